-- The list f as integers, null where a field is none.
list_transform(f, lambda x: CASE
    WHEN regexp_full_match(trim(x, $white_space), '[+-]?[0-9]+')
    THEN try_cast(trim(x, $white_space) AS BIGINT) END)
