"""Reference SQL (DuckDB dialect) for the matrix jobs, over the ``matrix_entries`` view."""

MATRIX_CELLS_CTE = """WITH classified AS (
  SELECT entry_seq, CASE WHEN tag = 'A' THEN 'A' ELSE 'B' END AS matrix, i, j, value,
    COALESCE(value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value) AND i >= 0 AND j >= 0, FALSE) AS valid
  FROM matrix_entries),
cells AS (
  SELECT matrix, i, j, arg_max(value, entry_seq) AS value, max(entry_seq) AS entry_seq, COUNT(*) AS n_entries
  FROM classified WHERE valid GROUP BY matrix, i, j),
a AS (SELECT i, j AS k, value FROM cells WHERE matrix = 'A'),
b AS (SELECT i AS k, j, value FROM cells WHERE matrix = 'B')
"""

MATRIX_PRODUCT_SQL = f"""{MATRIX_CELLS_CTE}
SELECT a.i, b.j, SUM(a.value * b.value) AS value FROM a JOIN b ON a.k = b.k GROUP BY a.i, b.j"""

MATRIX_PRODUCT_TEXT_SQL = f"""{MATRIX_CELLS_CTE}
SELECT printf('%d %d %.6f', i, j, CASE WHEN value = 0 THEN 0.0 ELSE value END) AS line FROM (
  SELECT a.i, b.j, SUM(a.value * b.value) AS value FROM a JOIN b ON a.k = b.k GROUP BY a.i, b.j)"""

PARTIAL_PRODUCTS_SQL = f"""{MATRIX_CELLS_CTE}
SELECT a.i, a.k, b.j, a.value * b.value AS product FROM a JOIN b ON a.k = b.k"""

SUMMED_PARTIAL_PRODUCTS_SQL = MATRIX_PRODUCT_SQL

DEDUPLICATED_CELLS_SQL = f"""{MATRIX_CELLS_CTE}
SELECT matrix, i, j, value, entry_seq, n_entries FROM cells"""

ENTRY_REPORT_SQL = f"""{MATRIX_CELLS_CTE}
SELECT c.entry_seq, c.matrix, c.i, c.j, c.value, c.valid,
  COALESCE(c.valid AND c.entry_seq < l.entry_seq, FALSE) AS superseded
FROM classified c LEFT JOIN cells l ON l.matrix = c.matrix AND l.i = c.i AND l.j = c.j"""

ENTRY_QUALITY_SQL = f"""{MATRIX_CELLS_CTE}
SELECT matrix, outcome, COUNT(*) AS n, COUNT(DISTINCT {{'i': i, 'j': j}}) AS n_cells FROM (
  SELECT c.matrix, c.i, c.j,
    CASE WHEN NOT c.valid THEN 'invalid' WHEN c.entry_seq < l.entry_seq THEN 'superseded' ELSE 'used' END AS outcome
  FROM classified c LEFT JOIN cells l ON l.matrix = c.matrix AND l.i = c.i AND l.j = c.j)
GROUP BY matrix, outcome"""

MATRIX_DIMENSIONS_SQL = f"""{MATRIX_CELLS_CTE}
SELECT matrix, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, COUNT(*) AS nnz,
  CAST(COUNT(*) FILTER (WHERE value = 0) AS BIGINT) AS n_zero
FROM cells GROUP BY matrix"""

GRAM_MATRIX_B_SQL = f"""{MATRIX_CELLS_CTE}
SELECT b1.j AS j1, b2.j AS j2, SUM(b1.value * b2.value) AS value FROM b b1 JOIN b b2 ON b1.k = b2.k
GROUP BY b1.j, b2.j"""
