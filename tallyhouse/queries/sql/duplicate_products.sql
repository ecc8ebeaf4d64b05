WITH RECURSIVE words AS (
  SELECT sku, category, unit, len(parts) AS size, unnest(parts) AS word
  FROM (SELECT *, list_distinct(regexp_extract_all(lower(label), '[^ \t\r\n]+')) AS parts FROM products)),
links AS (
  SELECT x.sku AS a, y.sku AS b FROM words x JOIN words y USING (category, unit, word) WHERE x.sku <> y.sku
  GROUP BY x.sku, y.sku, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))),
reach (sku, other) AS (SELECT DISTINCT a, a FROM links UNION SELECT sku, b FROM reach JOIN links ON other = a)
SELECT sku, min(other) AS cluster_sku, count(*) AS cluster_size FROM reach GROUP BY sku
