"""Survey specification: the raw question codes, analytic names, types, code lists and rules.

Everything schema-specific lives in one frozen :class:`SurveySpec`, so the operators stay generic
and take column names as parameters.  ``LABOUR_SURVEY`` is the preset for the quarterly
labour-force survey whose person files arrive as waves.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rule:
    """One named population rule; ``predicate`` is a Spark SQL boolean expression."""

    name: str
    predicate: str


@dataclass(frozen=True)
class SurveySpec:
    # Raw question code -> analytic name, in the canonical output order of the numeric,
    # categorical and bookkeeping columns.
    renames: tuple[tuple[str, str], ...]
    # Analytic columns parsed as numbers, with their final Spark type.
    numeric_types: tuple[tuple[str, str], ...]
    # Analytic columns holding categorical codes (kept as strings).
    code_columns: tuple[str, ...]
    # Closed vocabularies: anything else (NULL included) becomes the sentinel.
    closed_codes: tuple[tuple[str, tuple[str, ...]], ...]
    # Open vocabularies: only NULL or empty becomes the sentinel.
    open_codes: tuple[str, ...]
    sentinel: str
    key: tuple[str, ...]
    rules: tuple[Rule, ...]
    numeric_predictors: tuple[str, ...]
    categorical_predictors: tuple[str, ...]
    target: str
    seed: int = 42
    provenance: tuple[tuple[str, str], ...] = field(
        default=(("source_file", "string"), ("period", "string"),
                 ("wave_year", "int"), ("wave_quarter", "int")))

    @property
    def required_raw(self) -> tuple[str, ...]:
        return tuple(raw for raw, _ in self.renames)

    @property
    def harmonised_columns(self) -> tuple[str, ...]:
        """Analytic columns of a harmonised wave, provenance included."""
        return tuple(name for _, name in self.renames) + tuple(n for n, _ in self.provenance)

    @property
    def prepared_columns(self) -> tuple[str, ...]:
        return self.harmonised_columns + ("tenure",)

    def type_of(self, name: str) -> str:
        return dict(self.numeric_types).get(name, "string")

    @property
    def raw_of(self) -> dict[str, str]:
        return {name: raw for raw, name in self.renames}


# Raw column -> analytic name, as the survey's data dictionary defines the 14 required questions.
_RENAMES = (
    ("P05D01", "salary"),
    ("P02A03", "age"),
    ("P05C07A", "tenure_years"),
    ("P05C07B", "tenure_months"),
    ("P05H01A", "weekly_hours"),
    ("P03A03A", "education"),
    ("P05C16", "job_category"),
    ("DOMINIO", "domain"),
    ("OCUPADOS", "employed"),
    ("NUM_HOGAR", "household_id"),
    ("NUM_PERSONA", "person_id"),
    ("FACTOR", "weight"),
    ("ANIO", "reported_year"),
    ("TRIMESTRE", "reported_quarter"),
)

# Final types of the numeric columns.
_NUMERIC_TYPES = (
    ("salary", "double"),
    ("age", "double"),
    ("tenure_years", "double"),
    ("tenure_months", "double"),
    ("weekly_hours", "double"),
    ("employed", "int"),
    ("household_id", "bigint"),
    ("person_id", "bigint"),
    ("weight", "double"),
    ("reported_year", "int"),
    ("reported_quarter", "int"),
)

# Valid education levels 0-7 (0 = no schooling, a real level) and survey domains 1-3.
EDUCATION_CODES = ("0", "1", "2", "3", "4", "5", "6", "7")
DOMAIN_CODES = ("1", "2", "3")
# Job categories of wage earners: government, private sector, day labourer, domestic.
WAGE_EARNER_CODES = ("1", "2", "3", "4")
# Sentinel written for missing or invalid codes after validation.
UNKNOWN_CODE = "DESCONOCIDO"
MIN_WORKING_AGE = 15
MAX_WEEKLY_HOURS = 168

# The eight ordered rules that define the analytic population of wage earners.  A NULL verdict
# fails the rule (the predicates are wrapped in coalesce(..., false) where they are applied).
POPULATION_RULES = (
    Rule("employed", "employed = 1"),
    Rule("wage_earner", "job_category IN ('1', '2', '3', '4')"),
    Rule("positive_salary", "salary > 0"),
    Rule("working_age", f"age >= {MIN_WORKING_AGE}"),
    Rule("tenure_years_valid", "tenure_years >= 0"),
    Rule("tenure_months_valid", "tenure_months >= 0 AND tenure_months <= 11"),
    Rule("tenure_within_age", "tenure <= age"),
    Rule("hours_valid", f"weekly_hours > 0 AND weekly_hours <= {MAX_WEEKLY_HOURS}"),
)

LABOUR_SURVEY = SurveySpec(
    renames=_RENAMES,
    numeric_types=_NUMERIC_TYPES,
    code_columns=("education", "job_category", "domain"),
    closed_codes=(("education", EDUCATION_CODES), ("domain", DOMAIN_CODES)),
    open_codes=("job_category",),
    sentinel=UNKNOWN_CODE,
    key=("period", "household_id", "person_id"),
    rules=POPULATION_RULES,
    numeric_predictors=("age", "tenure", "weekly_hours"),
    categorical_predictors=("education", "job_category", "domain"),
    target="salary",
)

# Extensions of the raw file formats the survey is delivered in.
SURVEY_FORMATS = ("xlsx", "xls", "sav")
