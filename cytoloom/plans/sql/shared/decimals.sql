-- The list f as finite decimal numbers, null where a field is none.
list_transform(f, lambda x: CASE
    WHEN regexp_full_match(trim(x, $white_space),
                           '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(try_cast(trim(x, $white_space) AS DOUBLE))
    THEN try_cast(trim(x, $white_space) AS DOUBLE) END)
