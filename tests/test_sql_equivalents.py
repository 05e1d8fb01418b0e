"""Each Spark job against its plain-SQL statement run by DuckDB over the same tables."""

import pytest

from tests.conftest import as_bag
from wavelens.plans import describe, population, quality
from wavelens.plans import sql_equivalents as sql

CASES = [
    ("ingest_waves", population.harmonised, sql.INGEST_WAVES_SQL),
    ("prepare_population", lambda s, d: population.prepare_population(s, d), sql.PREPARE_POPULATION_SQL),
    ("rows_per_wave", population.rows_per_wave, sql.ROWS_PER_WAVE_SQL),
    ("filter_funnel", population.filter_funnel, sql.FILTER_FUNNEL_SQL),
    ("funnel_by_wave", population.funnel_by_wave, sql.FUNNEL_BY_WAVE_SQL),
    ("excluded_rows", lambda s, d: population.excluded_rows(s, d), sql.EXCLUDED_ROWS_SQL),
    ("check_file_manifest", quality.check_file_manifest, sql.CHECK_FILE_MANIFEST_SQL),
    ("delivery_lag", quality.delivery_lag, sql.DELIVERY_LAG_SQL),
    ("unparsable_values", quality.unparsable_values, sql.UNPARSABLE_VALUES_SQL),
    ("code_audit", quality.code_audit, sql.CODE_AUDIT_SQL),
    ("missingness_report", quality.missingness_report, sql.MISSINGNESS_REPORT_SQL),
    ("missingness_by_wave", quality.missingness_by_wave, sql.MISSINGNESS_BY_WAVE_SQL),
    ("uniqueness_report", quality.uniqueness_report, sql.UNIQUENESS_REPORT_SQL),
    ("duplicate_keys", quality.duplicate_keys, sql.DUPLICATE_KEYS_SQL),
    ("duplicate_rows", quality.duplicate_rows, sql.DUPLICATE_ROWS_SQL),
    ("panel_overlap", quality.panel_overlap, sql.PANEL_OVERLAP_SQL),
    ("exact_distinct_households", quality.exact_distinct_households, sql.EXACT_DISTINCT_HOUSEHOLDS_SQL),
    ("wage_median_by_wave", describe.wage_median_by_wave, sql.WAGE_MEDIAN_BY_WAVE_SQL),
    ("median_change_by_wave", describe.median_change_by_wave, sql.MEDIAN_CHANGE_BY_WAVE_SQL),
    ("wage_median_by_municipality", describe.wage_median_by_municipality, sql.WAGE_MEDIAN_BY_MUNICIPALITY_SQL),
    ("salary_quantiles_exact", describe.salary_quantiles_exact, sql.SALARY_QUANTILES_EXACT_SQL),
    ("median_by_education_exact", describe.median_by_education_exact, sql.MEDIAN_BY_EDUCATION_EXACT_SQL),
    ("category_distribution", describe.category_distribution, sql.CATEGORY_DISTRIBUTION_SQL),
    ("correlation_matrix", describe.correlation_matrix, sql.CORRELATION_MATRIX_SQL),
    ("salary_histogram", describe.salary_histogram, sql.SALARY_HISTOGRAM_SQL),
    ("log_salary_histogram", describe.log_salary_histogram, sql.LOG_SALARY_HISTOGRAM_SQL),
    ("salary_density", describe.salary_density, sql.SALARY_DENSITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, scale, name, job, statement):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = job(spark, folder)
    expected = duck(folder).execute(statement)
    names = [d[0] for d in expected.description]
    assert df.columns == names
    assert as_bag(df.collect(), 8) == as_bag(expected.fetchall(), 8)
