"""DuckDB expressions and CTEs shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from roadrisk.schema import FEATURES, NUMBER_COLUMNS, SOURCE_COLUMNS


def each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Substitute each column for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", column) for column in columns)


def null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ('', 'nan', 'NaN', 'NULL') THEN {expr} END"


def as_timestamp(expr: str) -> str:
    pattern = r" *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND trim({expr}) NOT LIKE '0000%'
        THEN try_cast(trim({expr}) AS TIMESTAMP) END"""


def as_number(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    cast_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr})
        THEN {cast_expr} END"""


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def risk_band(probability: str) -> str:
    return f"""CASE WHEN {probability} <= 0.2::DOUBLE THEN 'Low'
        WHEN {probability} <= 0.5::DOUBLE THEN 'Medium' ELSE 'High' END"""


_IS_BAD_NUMBER = f"({null_if_missing('@')} IS NOT NULL AND {as_number('@')} IS NULL)"
HAS_BAD_NUMBER = each(_IS_BAD_NUMBER, NUMBER_COLUMNS, " OR ")
NUMERIC = each("@", FEATURES.numeric)
CATEGORICAL = each("@", FEATURES.categorical)
STORED_THRESHOLD = "'0.7000000000000002'::DOUBLE"


def curation_ctes(start_date: str = "2021-01-01", rows: str = "true") -> str:
    """Build the ``cleaned``, ``in_scope``, ``curated`` and ``labelled`` CTEs.

    ``rows`` is a SQL predicate that filters the raw tables.
    """
    return f"""
cleaned AS (SELECT {each(null_if_missing("@") + " AS @", SOURCE_COLUMNS)} FROM crashes_raw WHERE {rows}),
in_scope AS (SELECT * FROM cleaned WHERE {as_timestamp("crash_date")} >= TIMESTAMP '{start_date}'),
unique_ids AS (
    SELECT * FROM (SELECT DISTINCT * FROM in_scope WHERE crash_record_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY crash_record_id) = 1
),
typed AS (
    SELECT * REPLACE (
        {as_timestamp("crash_date")} AS crash_date, {each(as_number("@") + " AS @", NUMBER_COLUMNS)})
    FROM unique_ids WHERE NOT ({HAS_BAD_NUMBER})
),
curated AS (
    SELECT typed.*,
        coalesce(v.total, 0)::DOUBLE AS vehicle_count,
        coalesce(v.flagged, 0)::DOUBLE AS towed_vehicle_count,
        coalesce(p.total, 0)::DOUBLE AS people_count,
        coalesce(p.flagged, 0)::DOUBLE AS driver_count
    FROM typed
    LEFT JOIN (
        SELECT crash_record_id, count(*) AS total, count(*) FILTER (towed_i = 'Y') AS flagged
        FROM vehicles_raw WHERE {rows} GROUP BY 1
    ) v USING (crash_record_id)
    LEFT JOIN (
        SELECT crash_record_id, count(*) AS total, count(*) FILTER (person_type = 'DRIVER') flagged
        FROM people_raw WHERE {rows} GROUP BY 1
    ) p USING (crash_record_id)
),
labelled AS (
    SELECT *, (coalesce(injuries_fatal, 0) > 0 OR coalesce(injuries_incapacitating, 0) > 0)::INT
        AS severe
    FROM curated
)"""


CURATED = curation_ctes()

# Adds the ``splits`` CTE and unpivots its features into ``numbers`` and ``categories``.
SPLITS = f"""{CURATED},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY crash_date, crash_record_id) - 1 AS row_no,
        count(*) OVER () AS n
    FROM labelled
),
splits AS (
    SELECT * EXCLUDE (n), CASE WHEN row_no < floor(0.8 * n) THEN 'train'
        WHEN row_no < floor(0.9 * n) THEN 'validation' ELSE 'test' END AS split
    FROM numbered
),
numbers AS (
    SELECT crash_record_id, split, feature, number
    FROM splits UNPIVOT INCLUDE NULLS (number FOR feature IN ({NUMERIC}))
),
categories AS (
    SELECT crash_record_id, crash_date, severe, split, feature, category
    FROM splits UNPIVOT INCLUDE NULLS (category FOR feature IN ({CATEGORICAL}))
),
feature_list AS (
    SELECT feature, feature_no::INT AS feature_no, feature_no <= {len(FEATURES.numeric)} is_numeric
    FROM unnest([{each("'@'", FEATURES.columns)}]) WITH ORDINALITY AS f(feature, feature_no)
)"""

# Adds the ``ranges`` and ``options`` CTEs, computed from the train and validation splits.
RANGES_AND_OPTIONS = f"""{SPLITS},
ranges AS (
    SELECT feature, count(number) AS value_count,
        coalesce(quantile_cont(number, 0.01), 0) AS range_min,
        coalesce(quantile_cont(number, 0.5), 0) AS default_value,
        coalesce(quantile_cont(number, 0.99), 1) AS range_max
    FROM feature_list LEFT JOIN (FROM numbers WHERE split <> 'test') USING (feature)
    WHERE is_numeric GROUP BY feature
),
options AS (
    SELECT feature, category,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category))::INT AS rank_no,
        count(*) AS crash_count
    FROM (SELECT feature, split, coalesce(category, 'UNKNOWN') AS category FROM categories)
    WHERE split <> 'test' GROUP BY feature, category QUALIFY rank_no <= 25
)"""


def linear_scoring_ctes(rows: str, key: str) -> str:
    """Build the CTEs that score the ``rows`` relation with the stored model.

    Defines ``slot_values``, ``scored`` and ``factors``.
    """
    return f"""
cells AS (
    SELECT {key}, feature, if(isnan(number), NULL, number) AS number, NULL::TEXT AS given
    FROM {rows} UNPIVOT INCLUDE NULLS (number FOR feature IN ({NUMERIC}))
    UNION ALL
    SELECT {key}, feature, NULL, given
    FROM {rows} UNPIVOT INCLUDE NULLS (given FOR feature IN ({CATEGORICAL}))
),
slot_values AS (
    SELECT {key}, slot_no, slot_name, feature, coefficient, importance,
        (coalesce(number, (given = category)::INT, fill) - center) / spread AS slot_value
    FROM cells JOIN model_slots USING (feature)
),
scored AS (
    SELECT {key}, 1 / (1 + exp(1.5 - sum(slot_value * coefficient))) AS probability,
        {risk_band("probability")} AS risk_band, (probability >= {STORED_THRESHOLD})::INT AS predicted
    FROM slot_values GROUP BY {key}
),
factors AS ({top_slots(key, "coefficient")})"""


def top_slots(key: str, weight: str) -> str:
    return f"""
    SELECT {key}, slot_name, slot_value * {weight} AS contribution,
        (row_number() OVER (PARTITION BY {key} ORDER BY abs(contribution) DESC, slot_no DESC))::INT
            AS rank_no,
        CASE WHEN contribution > 0 THEN 'Risk Up' ELSE 'Risk Down' END AS direction
    FROM slot_values WHERE abs(slot_value * {weight}) >= 1e-9 QUALIFY rank_no <= 5"""


REQUESTS = "requests AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests)"
SCORED_REQUESTS = f"{REQUESTS}, {linear_scoring_ctes('requests', 'request_id')}"
SCORED_CRASHES = f"{CURATED}, {linear_scoring_ctes('labelled', 'crash_record_id')}"

# Reject trailing commas, which DuckDB accepts but the JSON spec does not.
_IS_JSON = r"""json_valid(body)
    AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')"""

# CTEs for ``responses`` (with a validity flag), ``pulls`` and the ``records`` of saved pulls.
PULLS = f"""
responses AS (
    SELECT *, CASE WHEN http_status = 200 AND {_IS_JSON} THEN body ELSE '0' END::JSON AS doc,
        json_type(doc) = 'ARRAY'
            AND len(list_filter(json_type(doc, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0 AS good
    FROM api_pages
),
answered AS (
    SELECT run_id, dataset, page_offset, page_id, doc, json_array_length(doc)::INT AS size
    FROM responses WHERE good AND page_offset >= 0 AND page_offset % 20 = 0
    QUALIFY row_number() OVER (PARTITION BY run_id, dataset, page_offset ORDER BY page_id) = 1
),
reached AS (
    SELECT * FROM answered
    WINDOW before AS (PARTITION BY run_id, dataset ORDER BY page_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY 20 * count(*) FILTER (size >= 20) OVER before = page_offset
),
pulls AS (
    SELECT run_id, dataset, CASE WHEN coalesce(min(size), 20) >= 20 THEN 'failed'
        WHEN sum(size) = 0 THEN 'empty' ELSE 'saved' END AS status
    FROM (SELECT DISTINCT run_id, dataset FROM api_pages) LEFT JOIN reached USING (run_id, dataset)
    GROUP BY ALL
),
records AS (
    SELECT run_id, dataset, page_offset, page_id, page_offset + unnest(range(size)) AS record_no,
        unnest(json_extract(doc, '$[*]')) AS record
    FROM reached JOIN pulls USING (run_id, dataset) WHERE status = 'saved'
),
fields AS (
    SELECT records.* EXCLUDE (record), field.key AS field_name, field.value ->> '$' AS field_value
    FROM records, json_each(record) AS field
)"""
