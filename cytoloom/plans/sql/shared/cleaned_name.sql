-- The column researcher in its one spelling.
lower(nfc_normalize(regexp_replace(trim(researcher, $white_space), '[[:space:]]+', ' ', 'g')))
