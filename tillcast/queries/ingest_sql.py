"""Reference SQL for CSV ingestion and validation."""

from tillcast.schemas import COLUMN_TYPES, CSV_HEADERS, FILE_LAYOUTS

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+(\.0)?",
    "bigint": r"[+-]?\d+(\.0)?",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)",
    "date": r"\d{4}-\d\d-\d\d",
}

_FIELDS_EXPR = r"""
list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: trim(
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ' '))"""


def _cast_field_sql(name: str) -> str:
    data_type = COLUMN_TYPES[name]
    if data_type == "string":
        return f"{name}_text"
    text_expr = (
        f"split_part({name}_text, '.', 1)"
        if data_type.endswith("int")
        else f"{name}_text"
    )
    is_well_formed = f"regexp_full_match({name}_text, '{_TYPE_PATTERNS[data_type]}')"
    return f"CASE WHEN {is_well_formed} THEN try_cast({text_expr} AS {data_type}) END"


def _parsed_lines_ctes(kind: str) -> str:
    """Build the CTEs ``files`` (lines split into fields) and ``parsed`` (one row per data line)."""
    layout = FILE_LAYOUTS[kind]
    text_exprs = ", ".join(
        f"nullif(nullif(nullif(fields[list_position(header, '{CSV_HEADERS[name]}')], ''), 'NA'), "
        f"'NaN') AS {name}_text"
        for name in layout.columns
    )
    cast_exprs = ", ".join(
        f"{_cast_field_sql(name)} AS {name}" for name in layout.columns
    )
    conditions = [
        "len(fields) = len(header)",
        *(f"({name}_text IS NULL OR {name} IS NOT NULL)" for name in layout.columns),
        *(f"{name} IS NOT NULL" for name in layout.keys),
    ]
    return rf"""
    files AS (
        SELECT file_id, arrived_at, list_transform(
            list_filter(
                regexp_split_to_array(
                    regexp_replace(coalesce(body, ''), '^\x{{FEFF}}', ''), '\r?\n'),
                lambda line: line <> ''),
            lambda line: {_FIELDS_EXPR}) AS lines
        FROM csv_files WHERE kind = '{kind}'
    ),
    data_lines AS (
        SELECT file_id, arrived_at, lines[1] AS header, unnest(lines[2:]) AS fields,
            unnest(range(1, len(lines)))::INT AS line_no
        FROM files
    ),
    parsed AS (
        SELECT *, {" AND ".join(conditions)} AS accepted
        FROM (SELECT *, {cast_exprs} FROM (SELECT *, {text_exprs} FROM data_lines))
    )"""


def _line_outcomes_sql(kind: str) -> str:
    columns = FILE_LAYOUTS[kind].columns
    exprs = ", ".join(
        f"CASE WHEN accepted THEN {name} END AS {name}" for name in columns
    )
    return f"WITH {_parsed_lines_ctes(kind)} SELECT file_id, line_no, accepted, {exprs} FROM parsed"


LOAD_HISTORY_FILES_SQL = _line_outcomes_sql("history")

LOAD_FUTURE_FILES_SQL = _line_outcomes_sql("future")

LOAD_STORE_FILES_SQL = f"""
WITH {_parsed_lines_ctes("stores")}
SELECT {", ".join(FILE_LAYOUTS["stores"].columns)}, file_id
FROM parsed WHERE accepted
QUALIFY row_number() OVER (
    PARTITION BY store ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
"""

VALIDATE_SCORING_FILES_SQL = f"""
WITH {_parsed_lines_ctes("scoring")},
checked AS (
    SELECT file_id,
        coalesce(array_to_string(list_filter(
            {sorted(CSV_HEADERS[name] for name in FILE_LAYOUTS["scoring"].columns)},
            lambda name: NOT coalesce(list_contains(lines[1], name), false)), ','), '')
            AS missing_inputs,
        greatest(len(lines) - 1, 0) AS data_lines,
        (SELECT count(*) FROM parsed WHERE parsed.file_id = files.file_id AND NOT accepted)
            AS bad_lines
    FROM files
)
SELECT *, missing_inputs = '' AND bad_lines = 0 AND data_lines > 0 AS scorable FROM checked
"""
