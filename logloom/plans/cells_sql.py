"""SQL statements (DuckDB dialect) stating what the user-table queries return."""

LOAD_CELLS_SQL = """
SELECT DISTINCT row_key, family, qualifier, value, version FROM cell_puts
WHERE family IN ('base_info', 'extra_info')
"""

CURRENT_CELLS_SQL = f"""
WITH s AS ({LOAD_CELLS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                   ORDER BY version DESC, value DESC NULLS LAST) AS rn FROM s)
SELECT row_key, family, qualifier, value, version FROM r WHERE rn = 1
"""

GET_CELLS_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT * FROM c
WHERE row_key IN ('uid_shared', 'uid_00_1', 'uid_00_10', 'uid_01_7', 'no_such_row') AND family = 'base_info'
"""

SCAN_CELLS_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS pos, row_key, family, qualifier, value, version
FROM c WHERE row_key >= 'uid_00_10' AND row_key < 'uid_00_2'
"""

FILTER_CELLS_BY_VALUE_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT * FROM c WHERE value = encode('{{"k": 69}}')
"""

ASSEMBLE_ROWS_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT row_key, list({{'family': family, 'qualifier': qualifier, 'value': value, 'version': version}}
                     ORDER BY family, qualifier) AS cells
FROM c GROUP BY row_key
"""

UNDECLARED_CELL_PUTS_SQL = """
SELECT row_key, family, qualifier, value, version FROM cell_puts WHERE family NOT IN ('base_info', 'extra_info')
"""

CELL_HISTORY_SQL = f"""
WITH s AS ({LOAD_CELLS_SQL}),
v AS (SELECT row_key, family, qualifier, max(value) AS value, version AS valid_from FROM s GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY row_key, family, qualifier ORDER BY valid_from) AS valid_to FROM v
"""
