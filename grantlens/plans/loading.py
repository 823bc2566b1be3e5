"""Load raw export rows into the typed ``award`` and ``abstract`` tables.

Raw rows carry every export field as text plus their position ``(archive, member,
row_no)``; reading order is that position ascending. The typed tables keep one row
per ``application_id``: its last row in reading order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions import parsing as P
from grantlens.operators.latest import latest_per_key

READING_ORDER = ["archive", "member", "row_no"]

# The award table's columns in order, with the rule that types each one.
AWARD_COLUMNS = [
    ("application_id", "key"), ("activity", "text"), ("administering_ic", "text"),
    ("application_type", "int"), ("arra_funded", "flag"), ("award_notice_date", "date"),
    ("budget_start", "date"), ("budget_end", "date"), ("ed_inst_type", "text"),
    ("full_project_num", "text"), ("fy", "int"), ("ic_name", "text"), ("nih_spending_cats", "list"),
    ("org_city", "text"), ("org_country", "text"), ("org_dept", "text"), ("org_district", "text"),
    ("org_duns", "text"), ("org_fips", "text"), ("org_name", "text"), ("org_state", "text"),
    ("org_zipcode", "text"), ("funding_ics", "list"), ("project_start", "date"), ("project_end", "date"),
    ("project_terms", "list"), ("project_title", "text"), ("support_year", "int"),
    ("total_cost", "decimal"), ("total_cost_sub_project", "decimal"),
]
AWARD_FIELDS = [name for name, _ in AWARD_COLUMNS]
EXPORT_FIELDS = AWARD_FIELDS[1:]

# Per-column recodes applied before typing: support_year 'WC' means no value.
NULL_FORMS = {"support_year": ("WC",)}


def _typed(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "key":
        return c.cast("bigint").alias(name)
    if kind == "text":
        return P.blank_to_null(c).alias(name)
    if kind == "int":
        return P.parse_int(c, name, NULL_FORMS.get(name, ())).alias(name)
    if kind == "flag":
        return P.parse_flag(c, name).alias(name)
    if kind == "date":
        return P.parse_date(c, name).alias(name)
    if kind == "decimal":
        return P.parse_decimal(c, name).alias(name)
    if kind == "list":
        return P.parse_list(c, name).alias(name)
    raise ValueError(kind)


def _is_valid(name: str, kind: str) -> Column | None:
    c = F.col(name)
    if kind == "int":
        v = c if name not in NULL_FORMS else F.when(c.isin(*NULL_FORMS[name]), F.lit("")).otherwise(c)
        return P.is_valid_int(v)
    if kind == "flag":
        return P.is_valid_flag(c)
    if kind == "date":
        return P.is_valid_date(c)
    if kind == "decimal":
        return P.is_valid_decimal(c)
    if kind == "list":
        return c.isNotNull()
    return None


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Export headers come in any case; the tables use lower-case names."""
    return df.toDF(*[c.lower() for c in df.columns])


def type_award_rows(award_rows: DataFrame) -> DataFrame:
    """Type every raw row (any bad value raises) and keep the reading-order columns."""
    raw = lowercase_columns(award_rows)
    return raw.select(*READING_ORDER, *[_typed(name, kind) for name, kind in AWARD_COLUMNS])


def load_awards(award_rows: DataFrame) -> DataFrame:
    """The typed award table: one row per ``application_id`` from its last raw row.

    Blank fields become NULL, integer/flag/date/decimal text is typed, the three list
    fields are lower-cased, split on ``;`` and stripped. Every raw row is typed, so a
    bad value anywhere fails the job, not just in the winning rows.
    """
    typed = type_award_rows(award_rows)
    return latest_per_key(typed, ["application_id"], READING_ORDER).select(*AWARD_FIELDS)


def award_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(application_id, action, changed)`` for each award of ``new``: inserted, changed or
    unchanged against ``old``, with the sorted names of the columns that differ."""
    names = sorted(c for c in AWARD_FIELDS if c != "application_id")
    before = old.select("application_id", F.struct(*names).alias("_old"))
    differ = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in names]),
                      lambda c: c.isNotNull())
    inserted = F.col("_old").isNull()
    compared = new.join(before, "application_id", "left").select(
        "application_id", inserted.alias("_new"),
        F.when(inserted, F.array().cast("array<string>")).otherwise(differ).alias("changed"))
    action = F.when(F.col("_new"), "inserted").when(F.size("changed") > 0, "changed").otherwise("unchanged")
    return compared.select("application_id", action.alias("action"), "changed")


def load_abstracts(abstract_rows: DataFrame) -> DataFrame:
    """One row per ``application_id`` with the text of its last raw row, stored unchanged."""
    raw = lowercase_columns(abstract_rows)
    rows = raw.select(*READING_ORDER, F.col("application_id").cast("bigint"), "abstract_text")
    return latest_per_key(rows, ["application_id"], READING_ORDER).select("application_id", "abstract_text")


def validate_award_rows(award_rows: DataFrame) -> DataFrame:
    """One row per (raw row, column) whose value breaks the award typing rules."""
    raw = lowercase_columns(award_rows)
    checks = [(name, _is_valid(name, kind)) for name, kind in AWARD_COLUMNS]
    checks = [(name, ok) for name, ok in checks if ok is not None]
    bad = F.filter(
        F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), ok.alias("ok"))
                  for name, ok in checks]),
        lambda s: ~s["ok"],
    )
    exploded = raw.select("archive", "member", "row_no", F.col("application_id").cast("bigint"),
                          F.explode(bad).alias("b"))
    return exploded.select("archive", "member", "row_no", "application_id",
                           F.col("b.column_name").alias("column_name"), F.col("b.value").alias("value"))


def award_updates(award_rows: DataFrame) -> DataFrame:
    """Awards restated by several rows: version count, first/last archive, changed fields.

    One aggregation per ``application_id``: ``min``/``max`` of a struct led by the
    reading-order columns pick the first and last row, and the distinct count of the
    field struct gives the number of versions (NULL fields compare equal).
    """
    raw = lowercase_columns(award_rows)
    fields = F.struct(*[F.col(c) for c in EXPORT_FIELDS])
    pos = F.struct(*[F.col(c) for c in READING_ORDER], fields.alias("fields"))
    grouped = raw.groupBy(F.col("application_id").cast("bigint").alias("application_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(fields).alias("versions"),
        F.min(pos).alias("first"),
        F.max(pos).alias("last"),
    ).filter(F.col("n_rows") > 1)
    changed = F.sort_array(F.filter(
        F.array(*[F.when(~F.col(f"first.fields.{c}").eqNullSafe(F.col(f"last.fields.{c}")), F.lit(c))
                  for c in EXPORT_FIELDS]),
        lambda x: x.isNotNull()))
    return grouped.select(
        "application_id", "n_rows", "versions",
        F.col("first.archive").alias("first_archive"), F.col("last.archive").alias("last_archive"),
        changed.alias("changed"),
    )


# Reference SQL (DuckDB, over the raw tables as views) for the typed tables above.
_STRIP_SQL = (r"regexp_replace({x}, '^[\s\x{{0b}}\x{{85}}\p{{Z}}\x{{1c}}-\x{{1f}}]+|"
              r"[\s\x{{0b}}\x{{85}}\p{{Z}}\x{{1c}}-\x{{1f}}]+$', '', 'g')")


def _typed_sql(name: str, kind: str) -> str:
    x = f"nullif({name}, '')"
    if kind == "key":
        return f"CAST({name} AS BIGINT) AS {name}"
    if kind == "text":
        return f"{x} AS {name}"
    if kind == "int":
        if name in NULL_FORMS:
            forms = ", ".join(f"'{f}'" for f in NULL_FORMS[name])
            x = f"CASE WHEN {name} IN ({forms}) THEN NULL ELSE {x} END"
        return f"CAST({x} AS INTEGER) AS {name}"
    if kind == "flag":
        t = ", ".join(f"'{f}'" for f in P.TRUE_FORMS)
        f_ = ", ".join(f"'{f}'" for f in P.FALSE_FORMS)
        return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {name} IN ({t}) THEN true WHEN {name} IN ({f_}) THEN false "
                f"ELSE error('bad flag') END AS {name}")
    if kind == "date":
        return (f"CASE WHEN {x} IS NULL THEN NULL "
                f"WHEN regexp_full_match({name}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                f"THEN CAST(strptime({name}, '%m/%d/%Y') AS DATE) "
                f"WHEN regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T00:00:00)?') "
                f"THEN CAST(left({name}, 10) AS DATE) ELSE error('bad date') END AS {name}")
    if kind == "decimal":
        return f"CAST({x} AS DECIMAL(30,2)) AS {name}"
    if kind == "list":
        item = _STRIP_SQL.format(x="s")
        return (f"list_filter(list_transform(string_split(lower({name}), ';'), lambda s: {item}), "
                f"lambda s: s <> '') AS {name}")
    raise ValueError(kind)


AWARD_TABLE_SQL = (
    "SELECT " + ", ".join(AWARD_FIELDS) + " FROM (SELECT archive, member, row_no, "
    + ", ".join(_typed_sql(n, k) for n, k in AWARD_COLUMNS)
    + " FROM award_rows) QUALIFY row_number() OVER "
    "(PARTITION BY application_id ORDER BY archive DESC, member DESC, row_no DESC) = 1"
)

ABSTRACT_TABLE_SQL = (
    "SELECT application_id, abstract_text FROM abstract_rows QUALIFY row_number() OVER "
    "(PARTITION BY application_id ORDER BY archive DESC, member DESC, row_no DESC) = 1"
)

AWARD_UPDATES_SQL = (
    "SELECT application_id, count(*) AS n_rows, count(DISTINCT (" + ", ".join(EXPORT_FIELDS) + ")) AS versions, "
    "arg_min(archive, (archive, member, row_no)) AS first_archive, "
    "arg_max(archive, (archive, member, row_no)) AS last_archive, "
    "list_sort(list_filter([" + ", ".join(
        f"CASE WHEN arg_min_null({c}, (archive, member, row_no)) IS DISTINCT FROM arg_max_null({c}, (archive, member, row_no)) "
        f"THEN '{c}' END" for c in EXPORT_FIELDS) + "], lambda x: x IS NOT NULL)) AS changed "
    "FROM award_rows GROUP BY application_id HAVING count(*) > 1"
)


def _valid_sql(name: str, kind: str) -> str | None:
    v = name
    if kind == "int":
        forms = NULL_FORMS.get(name, ())
        extra = f" OR {v} IN ({', '.join(repr(f) for f in forms)})" if forms else ""
        return (f"({v} IS NULL OR {v} = ''{extra} OR (regexp_full_match({v}, '[+-]?[0-9]+') "
                f"AND TRY_CAST({v} AS INTEGER) IS NOT NULL))")
    if kind == "flag":
        forms = ", ".join(f"'{f}'" for f in P.TRUE_FORMS + P.FALSE_FORMS)
        return f"({v} IS NULL OR {v} = '' OR {v} IN ({forms}))"
    if kind == "date":
        return (f"({v} IS NULL OR {v} = '' OR (regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                f"AND try_strptime({v}, '%m/%d/%Y') IS NOT NULL) OR "
                f"(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T00:00:00)?') "
                f"AND TRY_CAST(left({v}, 10) AS DATE) IS NOT NULL))")
    if kind == "decimal":
        return (f"({v} IS NULL OR {v} = '' OR (regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
                f"AND TRY_CAST({v} AS DECIMAL(30,2)) IS NOT NULL))")
    if kind == "list":
        return f"({v} IS NOT NULL)"
    return None


VALIDATE_AWARD_ROWS_SQL = " UNION ALL ".join(
    f"SELECT archive, member, row_no, application_id, '{n}' AS column_name, {n} AS value FROM award_rows "
    f"WHERE NOT {_valid_sql(n, k)}"
    for n, k in AWARD_COLUMNS if _valid_sql(n, k) is not None)
