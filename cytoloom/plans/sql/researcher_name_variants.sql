-- Names are compared as lists of code points, because levenshtein() counts bytes.
WITH names AS (
    SELECT researcher, count(*) AS n, regexp_extract_all($cleaned_name, '(?s).') AS letters
    FROM $listings GROUP BY researcher HAVING len(letters) > 0
)
SELECT a.researcher AS name_a, b.researcher AS name_b, (a.letters <> b.letters)::BIGINT AS n_edits,
       a.n AS n_listings_a, b.n AS n_listings_b
FROM names a, names b
WHERE a.researcher < b.researcher AND abs(len(a.letters) - len(b.letters)) <= 1
  AND list_bool_or(list_transform(range(len(a.letters) + 1), lambda i:
      a.letters[:i] = b.letters[:i]
      AND (a.letters[i + 2:] = b.letters[i + 2:]
           OR a.letters[i + 1:] = b.letters[i + 2:]
           OR a.letters[i + 2:] = b.letters[i + 1:])))
