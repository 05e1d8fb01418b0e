"""The survey queries restated in plain SQL for DuckDB, over views named after the stored tables
(wave_rows, wave_rows_next, wave_files, wave_registry, code_labels).

They are a second, independent statement of what each Spark job returns and serve to check it.
Each constant is one SELECT built on shared common table expressions: accepted deliveries,
harmonised rows, validated rows and the analytic population.
"""

from __future__ import annotations

from wavelens.spec import (
    DOMAIN_CODES, EDUCATION_CODES, LABOUR_SURVEY, POPULATION_RULES, SURVEY_FORMATS)

_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_SQL_TYPES = {"double": "DOUBLE", "int": "INTEGER", "bigint": "BIGINT"}


def _strip(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _number_from_text(c: str, typ: str) -> str:
    t = _strip(c)
    v = f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN CAST({t} AS DOUBLE) END)"
    return v if typ == "double" else f"TRY_CAST(trunc({v}) AS {_SQL_TYPES[typ]})"


def _non_finite(c: str) -> str:
    # Tested on the text form: DuckDB may fold isnan() to false from Parquet statistics.
    return f"CAST({c} AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf')"


def _number_from_double(c: str, typ: str) -> str:
    v = f"(CASE WHEN {_non_finite(c)} THEN NULL ELSE CAST({c} AS DOUBLE) END)"
    return v if typ == "double" else f"TRY_CAST(trunc({v}) AS {_SQL_TYPES[typ]})"


def _code_from_text(c: str) -> str:
    t = rf"regexp_replace({_strip(c)}, '\.0$', '')"
    return f"(CASE WHEN {t} IN ('nan', 'None', '') THEN NULL ELSE {t} END)"


def _code_from_double(c: str) -> str:
    return f"(CASE WHEN {_non_finite(c)} THEN NULL ELSE {_code_from_text(f'CAST({c} AS VARCHAR)')} END)"


def _source_select(table: str, typed: bool) -> str:
    cols = []
    for raw, name in LABOUR_SURVEY.renames:
        if name in LABOUR_SURVEY.code_columns:
            cols.append(f"{_code_from_double(raw) if typed else _code_from_text(raw)} AS {name}")
        else:
            typ = LABOUR_SURVEY.type_of(name)
            if typed and raw in ("NUM_HOGAR", "NUM_PERSONA"):
                cols.append(f"CAST({raw} AS {_SQL_TYPES[typ]}) AS {name}")
            elif typed:
                cols.append(f"{_number_from_double(raw, typ)} AS {name}")
            else:
                cols.append(f"{_number_from_text(raw, typ)} AS {name}")
    cols.append(_strip("MUNICIPIO") + " AS municipality")
    return f"SELECT {', '.join(cols)}, source_file FROM {table}"


def _failed_step() -> str:
    whens = " ".join(f"WHEN NOT coalesce(({r.predicate}), false) THEN {i}"
                     for i, r in enumerate(POPULATION_RULES, start=1))
    return f"CASE {whens} ELSE 0 END"


def _in(codes) -> str:
    return ", ".join(f"'{c}'" for c in codes)


_HARMONISED = ", ".join(LABOUR_SURVEY.harmonised_columns)
_PREPARED = ", ".join(LABOUR_SURVEY.prepared_columns)
_STEPS = ", ".join(f"({i}, '{r.name}')" for i, r in enumerate(POPULATION_RULES, start=1))

BASE_CTES = f"""
files AS (
  SELECT file_name, min(period) AS period, min(received_at) AS received_at, count(*) AS n_logged
  FROM wave_files GROUP BY file_name),
manifest AS (
  SELECT file_name, period, received_at,
    CASE WHEN position('.' IN file_name) > 0
          AND lower(regexp_extract(file_name, '[^.]*$')) IN ({_in(SURVEY_FORMATS)})
         THEN lower(regexp_extract(file_name, '[^.]*$')) ELSE 'other' END AS format,
    n_logged
  FROM files),
manifest_status AS (
  SELECT m.*, CASE WHEN format = 'other' THEN 'unsupported_format'
                   WHEN period NOT IN (SELECT period FROM wave_registry) THEN 'unknown_period'
                   ELSE 'accepted' END AS status
  FROM manifest m),
raw AS (
  {_source_select('wave_rows', False)}
  UNION ALL
  {_source_select('wave_rows_next', True)}),
harmonised AS (
  SELECT r.*, m.period, g.wave_year, g.wave_quarter
  FROM raw r JOIN manifest_status m ON r.source_file = m.file_name AND m.status = 'accepted'
  JOIN wave_registry g ON g.period = m.period),
validated AS (
  SELECT salary, age, tenure_years, tenure_months, weekly_hours,
    CASE WHEN education IN ({_in(EDUCATION_CODES)}) THEN education ELSE 'DESCONOCIDO' END AS education,
    CASE WHEN job_category IS NULL OR job_category = '' THEN 'DESCONOCIDO' ELSE job_category END AS job_category,
    CASE WHEN domain IN ({_in(DOMAIN_CODES)}) THEN domain ELSE 'DESCONOCIDO' END AS domain,
    employed, household_id, person_id, weight, reported_year, reported_quarter,
    source_file, period, wave_year, wave_quarter,
    tenure_years + tenure_months / 12.0 AS tenure, municipality
  FROM harmonised),
flagged AS (SELECT *, {_failed_step()} AS failed_step FROM validated),
population AS (SELECT * FROM flagged WHERE failed_step = 0),
steps(step, rule) AS (VALUES {_STEPS})"""


def _with(body: str) -> str:
    return f"WITH {BASE_CTES}\n{body}"


INGEST_WAVES_SQL = _with(f"SELECT {_HARMONISED} FROM harmonised")

PREPARE_POPULATION_SQL = _with(f"SELECT {_PREPARED} FROM population")

ROWS_PER_WAVE_SQL = _with("SELECT period, count(*)::BIGINT AS n FROM harmonised GROUP BY period ORDER BY period")

FILTER_FUNNEL_SQL = _with("""
SELECT s.step::INTEGER AS step, s.rule,
  (SELECT count(*) FROM flagged f WHERE f.failed_step = s.step)::BIGINT AS excluded,
  (SELECT count(*) FROM flagged f WHERE f.failed_step = 0 OR f.failed_step > s.step)::BIGINT AS remaining,
  (SELECT count(*) FROM flagged)::BIGINT AS n_initial,
  (SELECT count(*) FROM flagged WHERE failed_step = 0)::BIGINT AS n_final
FROM steps s ORDER BY step""")

FUNNEL_BY_WAVE_SQL = _with("""
SELECT p.period, s.step::INTEGER AS step, s.rule,
  (SELECT count(*) FROM flagged f WHERE f.period = p.period AND f.failed_step = s.step)::BIGINT AS excluded,
  (SELECT count(*) FROM flagged f WHERE f.period = p.period
     AND (f.failed_step = 0 OR f.failed_step > s.step))::BIGINT AS remaining,
  (SELECT count(*) FROM flagged f WHERE f.period = p.period)::BIGINT AS n_initial,
  (SELECT count(*) FROM flagged f WHERE f.period = p.period AND f.failed_step = 0)::BIGINT AS n_final
FROM (SELECT DISTINCT period FROM flagged) p, steps s ORDER BY period, step""")

EXCLUDED_ROWS_SQL = _with(f"""
SELECT {_PREPARED}, failed_step::INTEGER AS failed_step, s.rule AS failed_rule
FROM flagged f JOIN steps s ON s.step = f.failed_step""")

CHECK_FILE_MANIFEST_SQL = _with("""
SELECT m.file_name, m.period, m.received_at, m.format, m.status, m.n_logged::BIGINT AS n_logged,
  ((SELECT count(*) FROM wave_rows w WHERE w.source_file = m.file_name)
   + (SELECT count(*) FROM wave_rows_next w WHERE w.source_file = m.file_name))::BIGINT AS n_rows
FROM manifest_status m ORDER BY file_name""")

DELIVERY_LAG_SQL = _with("""
, acc AS (
  SELECT m.file_name, m.period, m.received_at, g.wave_year * 10 + g.wave_quarter AS wave_order,
    make_timestamptz(g.wave_year + CASE WHEN g.wave_quarter = 4 THEN 1 ELSE 0 END,
                     (g.wave_quarter % 4) * 3 + 1, 1, 0, 0, 0, 'UTC') AS quarter_end
  FROM manifest_status m JOIN wave_registry g ON g.period = m.period WHERE m.status = 'accepted')
SELECT file_name, period, received_at,
  (epoch_us(received_at) - epoch_us(quarter_end)) / 86400000000.0 AS lag_days,
  coalesce(EXISTS (SELECT 1 FROM acc b WHERE b.wave_order > a.wave_order AND b.received_at < a.received_at), false)
    AS out_of_order
FROM acc a ORDER BY received_at, file_name""")

UNPARSABLE_VALUES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{name}' AS variable,
  count(*) FILTER (WHERE {raw} IS NOT NULL AND {_strip(raw)} <> '')::BIGINT AS n_present,
  count(*) FILTER (WHERE {raw} IS NOT NULL AND {_strip(raw)} <> ''
                   AND NOT regexp_full_match({_strip(raw)}, '{_NUMBER}'))::BIGINT AS n_unparsable
FROM wave_rows""" for raw, name in LABOUR_SURVEY.renames if name not in LABOUR_SURVEY.code_columns) + ")"

CODE_AUDIT_SQL = _with(f"""
SELECT variable, code, count(*)::BIGINT AS n,
  CASE WHEN variable = 'education' THEN CASE WHEN code IN ({_in(EDUCATION_CODES)}) THEN code ELSE 'DESCONOCIDO' END
       WHEN variable = 'domain' THEN CASE WHEN code IN ({_in(DOMAIN_CODES)}) THEN code ELSE 'DESCONOCIDO' END
       ELSE CASE WHEN code IS NULL OR code = '' THEN 'DESCONOCIDO' ELSE code END END AS validated
FROM (SELECT 'education' AS variable, education AS code FROM harmonised
      UNION ALL SELECT 'job_category', job_category FROM harmonised
      UNION ALL SELECT 'domain', domain FROM harmonised)
GROUP BY variable, code ORDER BY variable, code""")

_AUDITED = (("age", True), ("tenure", True), ("weekly_hours", True), ("education", False),
            ("job_category", False), ("domain", False), ("salary", True))


def _missingness(by: str) -> str:
    parts = []
    for name, numeric in _AUDITED:
        missing = f"{name} IS NULL OR isnan({name})" if numeric else f"{name} IS NULL"
        sentinel = "0" if numeric else f"count(*) FILTER (WHERE {name} = 'DESCONOCIDO')"
        parts.append(f"""SELECT {by}'{name}' AS variable,
  count(*) FILTER (WHERE {missing})::BIGINT AS n_missing,
  round(100.0 * count(*) FILTER (WHERE {missing}) / count(*), 2)::DOUBLE AS pct_missing,
  count(*)::BIGINT AS n_total, ({sentinel})::BIGINT AS n_sentinel
FROM validated{' GROUP BY period' if by else ''}""")
    return _with("SELECT * FROM (" + " UNION ALL ".join(parts) + ")")


MISSINGNESS_REPORT_SQL = _missingness("")
MISSINGNESS_BY_WAVE_SQL = _missingness("period, ")

UNIQUENESS_REPORT_SQL = _with(f"""
, variants AS (SELECT {_PREPARED}, count(*) AS copies FROM validated GROUP BY ALL)
, per_key AS (
  SELECT period, household_id, person_id, sum(copies) AS rows, count(*) AS distinct_rows
  FROM variants GROUP BY period, household_id, person_id HAVING sum(copies) > 1)
SELECT count(*)::BIGINT AS duplicate_keys, coalesce(sum(rows), 0)::BIGINT AS rows_involved,
  coalesce(sum(rows - distinct_rows), 0)::BIGINT AS exact_duplicates,
  coalesce(sum(distinct_rows - 1), 0)::BIGINT AS conflicts
FROM per_key""")

DUPLICATE_KEYS_SQL = _with("""
SELECT period, household_id, person_id, count(*)::BIGINT AS n FROM validated
GROUP BY period, household_id, person_id HAVING count(*) > 1 ORDER BY period, household_id, person_id""")

DUPLICATE_ROWS_SQL = _with(f"""
SELECT {', '.join('v.' + c for c in LABOUR_SURVEY.prepared_columns)} FROM validated v
JOIN (SELECT period, household_id, person_id FROM validated
      GROUP BY period, household_id, person_id HAVING count(*) > 1) k
  ON v.period IS NOT DISTINCT FROM k.period AND v.household_id IS NOT DISTINCT FROM k.household_id
 AND v.person_id IS NOT DISTINCT FROM k.person_id""")

PANEL_OVERLAP_SQL = _with("""
, waves AS (SELECT period, row_number() OVER (ORDER BY wave_year, wave_quarter, period) AS o FROM wave_registry)
, pairs AS (SELECT a.period AS period_from, b.period AS period_to FROM waves a JOIN waves b ON b.o = a.o + 1)
, persons AS (SELECT DISTINCT period, household_id, person_id FROM harmonised
              WHERE household_id IS NOT NULL AND person_id IS NOT NULL)
SELECT p.period_from, p.period_to,
  (SELECT count(*) FROM persons x WHERE x.period = p.period_from)::BIGINT AS n_from,
  (SELECT count(*) FROM persons x WHERE x.period = p.period_to)::BIGINT AS n_to,
  (SELECT count(*) FROM persons x JOIN persons y ON x.household_id = y.household_id
     AND x.person_id = y.person_id WHERE x.period = p.period_from AND y.period = p.period_to)::BIGINT AS n_both
FROM pairs p ORDER BY period_from""")

EXACT_DISTINCT_HOUSEHOLDS_SQL = _with("""
SELECT period, count(DISTINCT household_id)::BIGINT AS households FROM harmonised
WHERE household_id IS NOT NULL GROUP BY period ORDER BY period""")

WAGE_MEDIAN_BY_WAVE_SQL = _with("""
SELECT period, count(*)::BIGINT AS n, quantile_disc(salary, 0.5)::DOUBLE AS median
FROM population GROUP BY period ORDER BY period""")

MEDIAN_CHANGE_BY_WAVE_SQL = _with("""
, m AS (SELECT period, wave_year, wave_quarter, count(*)::BIGINT AS n,
               quantile_disc(salary, 0.5)::DOUBLE AS median
        FROM population GROUP BY period, wave_year, wave_quarter)
SELECT period, n, median,
  lag(median) OVER (ORDER BY wave_year, wave_quarter, period) AS previous_median,
  median - lag(median) OVER (ORDER BY wave_year, wave_quarter, period) AS change
FROM m ORDER BY wave_year, wave_quarter, period""")

WAGE_MEDIAN_BY_MUNICIPALITY_SQL = _with("""
SELECT p.municipality, (SELECT min(label) FROM code_labels l
                        WHERE l.variable = 'MUNICIPIO' AND l.code = p.municipality) AS label,
  count(*)::BIGINT AS n, quantile_disc(salary, 0.5)::DOUBLE AS median
FROM population p GROUP BY p.municipality ORDER BY p.municipality""")

_QUANTILE_PROBS = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
SALARY_QUANTILES_EXACT_SQL = _with("""
, pops AS (
  SELECT CASE WHEN wave_year = 2025 THEN 'train_2025' WHEN period = '2026T1' THEN 'holdout_2026T1' END
         AS population, salary FROM population)
SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT population, {p}::DOUBLE AS p, quantile_disc(salary, {p})::DOUBLE AS value "
    f"FROM pops WHERE population IS NOT NULL GROUP BY population" for p in _QUANTILE_PROBS)
    + ") ORDER BY population, p")

MEDIAN_BY_EDUCATION_EXACT_SQL = _with("""
SELECT education, count(*)::BIGINT AS n, quantile_disc(salary, 0.5)::DOUBLE AS median, avg(salary) AS mean
FROM population WHERE wave_year = 2025 GROUP BY education ORDER BY median DESC, education""")

CATEGORY_DISTRIBUTION_SQL = _with("""
, t AS (SELECT * FROM population WHERE wave_year = 2025)
, c AS (SELECT 'education' AS variable, education AS category, count(*) AS count FROM t GROUP BY 2
        UNION ALL SELECT 'job_category', job_category, count(*) FROM t GROUP BY 2
        UNION ALL SELECT 'domain', domain, count(*) FROM t GROUP BY 2)
SELECT variable, category, count::BIGINT AS count,
  count * 100.0 / sum(count) OVER (PARTITION BY variable) AS pct
FROM c ORDER BY variable, count DESC, category""")

_NUMERIC = ("salary", "age", "tenure", "weekly_hours")
CORRELATION_MATRIX_SQL = _with("""
, t AS (SELECT salary, age, tenure, weekly_hours FROM population
        WHERE wave_year = 2025 AND salary IS NOT NULL AND age IS NOT NULL
          AND tenure IS NOT NULL AND weekly_hours IS NOT NULL)
SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, " + ("1.0::DOUBLE AS r" if x == y else
    f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
    f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END AS r FROM t")
    for x in _NUMERIC for y in _NUMERIC) + ")")


def _histogram(log: bool) -> str:
    v = "log10(salary)" if log else "salary"
    lower = "lo + b.bin * w"
    upper = "lo + (b.bin + 1) * w"
    if log:
        lower, upper = f"pow(10, {lower})", f"pow(10, {upper})"
    return _with(f"""
, t AS (SELECT {v} AS v FROM population WHERE wave_year = 2025 AND salary > 0)
, r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM t)
, bins AS (SELECT range::INTEGER AS bin FROM range(50))
SELECT b.bin, {lower} AS lower, {upper} AS upper,
  (SELECT count(*) FROM t WHERE (t.v >= r.lo + b.bin * r.w AND t.v < r.lo + (b.bin + 1) * r.w)
     OR (b.bin = 49 AND t.v = r.hi) OR (r.w = 0 AND b.bin = 0))::BIGINT AS count
FROM bins b, r ORDER BY bin""")


SALARY_HISTOGRAM_SQL = _histogram(False)
LOG_SALARY_HISTOGRAM_SQL = _histogram(True)

SALARY_DENSITY_SQL = _with("""
, t AS (SELECT salary AS v FROM population WHERE wave_year = 2025 AND salary IS NOT NULL)
, s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM t)
, g AS (SELECT range::INTEGER AS point, s.lo + range * (s.hi - s.lo) / 199 AS x, s.n, s.h FROM range(200), s)
SELECT g.point, g.x AS salary,
  CASE WHEN g.h > 0 THEN (SELECT sum(exp(-0.5 * pow((g.x - t.v) / g.h, 2))) FROM t)
                         / (g.n * g.h * sqrt(2 * pi())) END AS density
FROM g ORDER BY point""")
