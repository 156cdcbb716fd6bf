"""Validation flags, quarantines, profiles and the declared checks of the models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.functions.rules import (
    ACCEPTED_STATUSES,
    DEFAULT_AS_OF,
    ENTITY_FLAG_BY_RULE,
    PAGE_FLAG_BY_RULE,
    all_true,
    as_of_date,
    entity_flag_columns,
    page_flag_columns,
    failed_rules,
)
from reglink.functions.text import norm, parse_register_date
from reglink.operators import matching, quality, staging
from reglink.plans import inputs
from reglink.schemas import ENTITY_TEXT_COLUMNS, PAGE_TEXT_COLUMNS, RAW_ENTITIES, RAW_PAGES
from reglink.sinks.tables import write_table


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def flag_entities(raw: DataFrame, known_types: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every raw register row with its staging flags; no row is dropped."""
    flagged = raw.select(*raw.columns, *[e.alias(n) for n, e in entity_flag_columns(as_of).items()])
    typed = staging.with_type_check(flagged, known_types)
    return typed.select(
        *RAW_ENTITIES.names,
        "is_valid_abn", "is_valid_entity_name", "is_known_entity_type", "is_valid_status",
        "is_valid_postcode", "is_valid_start_date",
        F.coalesce(~F.col("is_known_entity_type"), F.lit(False)).alias("needs_verification"),
    )


def flag_pages(raw: DataFrame) -> DataFrame:
    """Every raw page row with its staging flags; no row is dropped."""
    return raw.select(*RAW_PAGES.names, *[e.alias(n) for n, e in page_flag_columns().items()])


def entity_rule_flags(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Attach the staging validation flags to every raw register row."""
    return flag_entities(inputs.raw_entities(spark, tables_dir), inputs.known_types(spark, tables_dir), as_of)


def page_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach the staging validation flags to every raw page row."""
    return flag_pages(inputs.raw_pages(spark, tables_dir))


def rejected_entity_rows(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    flagged = raw.select(*raw.columns, *[e.alias(n) for n, e in entity_flag_columns(as_of).items()])
    rejected = flagged.where(~all_true(ENTITY_FLAG_BY_RULE.values()))
    return rejected.select(*RAW_ENTITIES.names, failed_rules(ENTITY_FLAG_BY_RULE).alias("failed_rules"))


def rejected_page_rows(raw: DataFrame) -> DataFrame:
    flagged = flag_pages(raw)
    rejected = flagged.where(~all_true(PAGE_FLAG_BY_RULE.values()))
    return rejected.select(*RAW_PAGES.names, failed_rules(PAGE_FLAG_BY_RULE).alias("failed_rules"))


def rejected_entities(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> DataFrame:
    """Quarantine the raw register rows that staging drops, with the rules each fails."""
    rows = rejected_entity_rows(inputs.raw_entities(spark, tables_dir), as_of)
    return write_table(rows, "rejected_entities", location)


def rejected_pages(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Quarantine the raw page rows that staging drops, with the rules each fails."""
    rows = rejected_page_rows(inputs.raw_pages(spark, tables_dir))
    return write_table(rows, "rejected_pages", location)


def rejection_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per staging rule, how many raw rows fail it, for both raw tables (one pass each)."""
    frames = []
    for model, raw, flags in (
        ("stage_entities", inputs.raw_entities(spark, tables_dir), ENTITY_FLAG_BY_RULE),
        ("stage_pages", inputs.raw_pages(spark, tables_dir), PAGE_FLAG_BY_RULE),
    ):
        exprs = entity_flag_columns(as_of) if model == "stage_entities" else page_flag_columns()
        counts = raw.agg(
            *[F.count_if(~F.coalesce(exprs[flag], F.lit(False))).alias(rule) for rule, flag in flags.items()],
            F.count(F.lit(1)).alias("_total"),
        )
        pairs = ", ".join(f"'{r}', `{r}`" for r in flags)
        frames.append(counts.selectExpr(
            f"'{model}' as model", f"stack({len(flags)}, {pairs}) as (rule, failed)", "_total as total"
        ))
    return _union(frames)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and empty-string counts of every column of the two raw tables."""
    frames = []
    for table, raw in (
        ("register_entities", inputs.raw_entities(spark, tables_dir)),
        ("crawl_companies", inputs.raw_pages(spark, tables_dir)),
    ):
        aggs = [F.count(F.lit(1)).alias("_total")]
        for f in raw.schema.fields:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
            empty = (F.col(f.name) == "") if f.dataType.simpleString() == "string" else F.lit(False)
            aggs.append(F.count_if(empty).alias(f"e_{f.name}"))
        counts = raw.agg(*aggs)
        names = [f.name for f in raw.schema.fields]
        triples = ", ".join(f"'{n}', `n_{n}`, `e_{n}`" for n in names)
        frames.append(counts.selectExpr(
            f"'{table}' as table_name",
            f"stack({len(names)}, {triples}) as (column_name, nulls, empties)",
            "_total as total",
        ))
    return _union(frames)


def unexpected_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw status values other than exactly ACT or CAN, with their row counts."""
    raw = inputs.raw_entities(spark, tables_dir)
    odd = raw.where(F.col("entity_status").isNotNull() & ~F.col("entity_status").isin(*ACCEPTED_STATUSES))
    return odd.groupBy("entity_status").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_entity_groups(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid raw register rows that collapse into one staged row, and their distinct versions."""
    valid = staging.valid_entities(inputs.raw_entities(spark, tables_dir), as_of)
    grouped = valid.groupBy("abn", norm("entity_name").alias("name_normalized")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*ENTITY_TEXT_COLUMNS)).alias("distinct_rows"),
    )
    return grouped.where(F.col("rows") >= 2)


def duplicate_page_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw page rows that collapse into one staged page, and their distinct versions."""
    valid = staging.valid_pages(inputs.raw_pages(spark, tables_dir))
    grouped = valid.groupBy(
        norm("url").alias("url_normalized"), norm("company_name").alias("company_name_normalized")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*PAGE_TEXT_COLUMNS)).alias("distinct_rows"),
    )
    return grouped.where(F.col("rows") >= 2)


def constraints_of(stage_entities: DataFrame, stage_pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Key, not-null, unique and check constraints of the staged tables, with violations."""
    date = parse_register_date("entity_start_date")
    e = stage_entities.withColumn("entity_name_normalized", norm("entity_name"))
    parts = [
        quality.labelled(quality.primary_key(stage_pages, "auto_id"), model="stage_pages", constraint_name="primary_key"),
        quality.labelled(quality.not_null(stage_pages, ["url", "company_name"]), model="stage_pages", constraint_name="not_null"),
        quality.labelled(quality.unique(stage_pages, ["url_normalized", "company_name_normalized"]), model="stage_pages", constraint_name="unique"),
        quality.labelled(quality.primary_key(e, "auto_id"), model="stage_entities", constraint_name="primary_key"),
        quality.labelled(quality.not_null(e, ["abn", "entity_name", "entity_start_date"]), model="stage_entities", constraint_name="not_null"),
        quality.labelled(quality.check(e, "entity_status", ~F.col("entity_status").isin(*ACCEPTED_STATUSES)), model="stage_entities", constraint_name="check"),
        quality.labelled(quality.check(e, "entity_postcode", F.length("entity_postcode") != 4), model="stage_entities", constraint_name="check"),
        quality.labelled(quality.check(e, "entity_start_date", date.isNull() | (date > as_of_date(as_of))), model="stage_entities", constraint_name="check"),
        quality.labelled(quality.unique(e, ["abn", "entity_name_normalized"]), model="stage_entities", constraint_name="unique"),
    ]
    out = _union(parts)
    return out.select("model", "constraint_name", F.col("column").alias("columns"),
                      F.col("violations").cast("long").alias("violations"))


def staged_constraints(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Check the documented constraints of the two staged tables."""
    raw_e, raw_p = inputs.raw_entities(spark, tables_dir), inputs.raw_pages(spark, tables_dir)
    se = staging.stage_entities(raw_e, inputs.known_types(spark, tables_dir), as_of)
    sp = staging.stage_pages(raw_p, as_of)
    return constraints_of(se, sp, as_of)


def assertions_of(stage_pages: DataFrame, stage_entities: DataFrame, match_exact: DataFrame, presence_fact: DataFrame) -> DataFrame:
    """The sixteen column assertions of the published models."""
    parts = [
        quality.labelled(quality.not_null(stage_pages, ["auto_id", "url", "company_name", "url_normalized", "company_name_normalized"]), model="stage_pages", check="not_null"),
        quality.labelled(quality.not_null(stage_entities, ["auto_id", "abn", "entity_name", "entity_postcode"]), model="stage_entities", check="not_null"),
        quality.labelled(quality.unique(stage_entities, ["abn"]), model="stage_entities", check="unique"),
        quality.labelled(quality.accepted_values(stage_entities, "entity_status", ACCEPTED_STATUSES), model="stage_entities", check="accepted_values"),
        quality.labelled(quality.not_null(match_exact, ["abn", "entity_name", "url"]), model="match_exact", check="not_null"),
        quality.labelled(quality.not_null(presence_fact, ["abn", "url"]), model="presence_fact", check="not_null"),
    ]
    out = _union(parts).withColumn("violations", F.col("violations").cast("long"))
    return out.select("model", "check", "column", "violations", (F.col("violations") == 0).alias("passed"))


def quality_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the sixteen column assertions on the published models; report violations."""
    se = staging.stage_entities(inputs.raw_entities(spark, tables_dir), inputs.known_types(spark, tables_dir), as_of)
    sp = staging.stage_pages(inputs.raw_pages(spark, tables_dir), as_of)
    exact = matching.match_exact(se, sp)
    return assertions_of(sp, se, exact, matching.presence_fact(exact))
