"""Runnable jobs over a folder of source tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``fonte_decisoes.parquet`` (the decision export), ``fonte_decisoes_revisao.parquet``
(its later re-export), ``fluxo_decisoes.parquet`` (the export as a feed of numbered lots)
and ``camaras_depara.parquet`` (the crosswalk deliveries), and returns a lazy DataFrame. Nothing is collected: the caller decides whether
to show, write or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.functions import extract_epoch_ms, month_key, safe_int, trim_spaces
from acervo.operators.changes import replace_by_key
from acervo.operators.graph import follow_edges
from acervo.operators.sampling import stratified_sample
from acervo.plans import chamber_reports, checks, court, history, pipeline, reports
from acervo.plans import extract as extract_plan
from acervo.plans import propensity
from acervo.session import case_sensitive, cut_lineage, fresh_dir, shared_root
from acervo.sources import layers
from acervo.sources.extract import EXPORT_COLUMNS, EXTRACT_COLUMNS, read_extract
from acervo.sources.text_files import read_text_csv, write_text_csv

DECISIONS = "fonte_decisoes"
REVISIONS = "fonte_decisoes_revisao"
DELIVERIES = "camaras_depara"
FEED = "fluxo_decisoes"


# --- inputs -------------------------------------------------------------------------


def table_path(tables_dir: str, name: str) -> str:
    """Path of a source table inside the tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11 allow-listed columns of the decision export."""
    return read_extract(spark, table_path(tables_dir, DECISIONS))


def read_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11 allow-listed columns of the later re-export."""
    return read_extract(spark, table_path(tables_dir, REVISIONS))


def read_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 14 columns of the decision export, judge names and texts included."""
    return spark.read.parquet(table_path(tables_dir, DECISIONS)).select(*EXPORT_COLUMNS)


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crosswalk delivery, one row per delivered document."""
    return spark.read.parquet(table_path(tables_dir, DELIVERIES))


def chambers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chamber dimension from the crosswalk in force (the latest delivery)."""
    return court.chambers_from_deliveries(read_deliveries(spark, tables_dir))


def treated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treated decisions: deduplicated, cleaned, resolved and tagged."""
    return court.treat_decisions(read_decisions(spark, tables_dir), chambers(spark, tables_dir))


def valid_and_quarantine(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) sides of the treated decisions."""
    return court.quarantine_decisions(treated(spark, tables_dir))


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption table: valid decisions with month and single-judge flag."""
    valid, _ = valid_and_quarantine(spark, tables_dir)
    return court.build_gold(valid)


def current_layers(spark: SparkSession) -> str:
    """Root of the layers that the single-table jobs publish: one place, so a new
    run replaces the tables of the one before it."""
    return f"{shared_root(spark)}/acervo-current-layers"


def source_state(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A mark that changes when a source table's files do: their paths, sizes and times of change.

    Only listings are read. After a change of the cleaning rules themselves, run the
    publishing job again: it always writes anew.
    """
    files = spark.read.format("binaryFile").load([table_path(tables_dir, name) for name in names])
    mark = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return str(files.agg(mark).first()[0])


def published_chambers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published chamber dimension, made anew only if the deliveries have changed since."""
    state = source_state(spark, tables_dir, DELIVERIES)
    found = layers.read_if_made_from(spark, current_layers(spark), "silver", pipeline.SILVER_CHAMBERS, state)
    return clean_chambers(spark, tables_dir) if found is None else found


def published_treated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published treated table, made anew only if its sources have changed since."""
    state = source_state(spark, tables_dir, DECISIONS, DELIVERIES)
    found = layers.read_if_made_from(spark, current_layers(spark), "silver", pipeline.SILVER_TREATED, state)
    return treat_decisions(spark, tables_dir) if found is None else found


def publish_split(spark: SparkSession, treated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publish the valid and quarantined sides of a treated table; returns both."""
    valid, rejected = court.quarantine_decisions(treated_df)
    root = current_layers(spark)
    valid, rejected = layers.publish_together(
        [(valid, root, "silver", pipeline.SILVER_VALID), (rejected, root, "silver", pipeline.SILVER_QUARANTINE)]
    )
    return valid, rejected


# --- crosswalk ----------------------------------------------------------------------


def flatten_crosswalk_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered crosswalk as text rows, one per chamber element."""
    return court.flatten_deliveries(read_deliveries(spark, tables_dir))


def crosswalk_delivery_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions that the newest crosswalk gives another chamber, area or quarantine verdict.

    Without an earlier delivery to compare with there are no rows.
    """
    deliveries, raw = read_deliveries(spark, tables_dir), read_decisions(spark, tables_dir)
    current = court.chambers_from_deliveries(deliveries)
    earlier = court.earlier_crosswalk(deliveries)
    if earlier is None:
        raw, earlier = raw.limit(0), current
    else:
        earlier = court.clean_chambers(earlier)
    return court.crosswalk_impact(raw, earlier, current)


def clean_chambers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the chamber dimension from the crosswalk in force."""
    state = source_state(spark, tables_dir, DELIVERIES)
    return layers.publish(chambers(spark, tables_dir), current_layers(spark), "silver", pipeline.SILVER_CHAMBERS, state)


# --- per-row cleaning ---------------------------------------------------------------


def dedup_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw record per trimmed document id."""
    return court.dedup_decisions(read_decisions(spark, tables_dir))


def normalize_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw class, its cleaned form and its appeal-type group, per raw row.

    ``Classe`` and ``classe`` differ in case only, so the result has a session of its own.
    """
    raw = read_decisions(case_sensitive(spark), tables_dir)
    classe = court.clean_class(F.col("Classe"))
    return raw.select("_id", "Classe", classe.alias("classe"), court.class_group(classe).alias("grupo_classe"))


def map_decision_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw decision type and its closed-vocabulary value, per raw row."""
    raw = read_decisions(spark, tables_dir)
    return raw.select("_id", "DescrTipDoc", court.decision_type(F.col("DescrTipDoc")).alias("tipo_decisao"))


def parse_decision_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch milliseconds, UTC-3 calendar date and month, per raw row."""
    raw = read_decisions(spark, tables_dir)
    ms = extract_epoch_ms(F.col("DtHrMov"))
    day = court.decision_date(F.col("DtHrMov"))
    return raw.select(
        "_id", "DtHrMov", ms.alias("epoch_ms"), day.alias("data_movimento"), month_key(day).alias("mes")
    )


def normalize_body_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised deciding-body name and current-chamber lookup key, per raw row."""
    raw = read_decisions(spark, tables_dir)
    orgao = court.body_name(F.col("NomeOrgJulg"))
    return raw.select(
        "_id", "NomeOrgJulg", orgao.alias("orgao_original"), court.current_chamber_key(orgao).alias("camara_nova")
    )


def safe_integer_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document and judge codes typed as integers, null for junk, per raw row."""
    raw = read_decisions(spark, tables_dir)
    return raw.select(
        "_id",
        "CodDoc",
        safe_int(F.col("CodDoc"), "bigint").alias("cod_doc"),
        "CodMagRel",
        safe_int(F.col("CodMagRel"), "int").alias("cod_relator"),
    )


def resolve_chambers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row (no dedup) resolved to its current chamber and area."""
    cleaned = court.clean_decisions(read_decisions(spark, tables_dir))
    resolved = court.resolve_chambers(cleaned, chambers(spark, tables_dir))
    return resolved.select(
        "_id", "orgao_original", "orgao_julgador", "area", "veio_de_nome_antigo", "casou_atual"
    )


def tag_invalid_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine reason (or null) of every treated decision."""
    resolved = court.resolved_decisions(read_decisions(spark, tables_dir), chambers(spark, tables_dir))
    return resolved.select("id_documento", "motivo_invalido")


# --- models -------------------------------------------------------------------------


def treat_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the treated decision table, valid and invalid rows alike."""
    state = source_state(spark, tables_dir, DECISIONS, DELIVERIES)
    return layers.publish(treated(spark, tables_dir), current_layers(spark), "silver", pipeline.SILVER_TREATED, state)


def quarantine_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the treated table and its valid and quarantined sides; returns the quarantine."""
    _, rejected = publish_split(spark, treat_decisions(spark, tables_dir))
    return rejected


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the gold table: one row per valid decision."""
    return layers.publish(gold(spark, tables_dir), current_layers(spark), "gold", pipeline.GOLD)


# --- reports ------------------------------------------------------------------------


def report_rate_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: decisions and single-judge share per area."""
    return reports.rate_by_area(gold(spark, tables_dir))


def report_rate_by_chamber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions and single-judge share per chamber and area."""
    return reports.rate_by_chamber(gold(spark, tables_dir))


def report_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions and single-judge share per appeal-type group and area."""
    return reports.rate_by_class(gold(spark, tables_dir))


def report_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions and single-judge share per month and area."""
    return reports.rate_by_month(gold(spark, tables_dir))


def report_rate_by_judge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions, single-judge share and areas per reporting judge."""
    return reports.rate_by_judge(gold(spark, tables_dir))


def monthly_share_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share per area with its change from the previous month present."""
    return reports.monthly_share_change(reports.rate_by_month(gold(spark, tables_dir)))


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined decisions per reason and month, with their share of treated rows."""
    return reports.quarantine_reason_counts(treated(spark, tables_dir))


def former_name_matches_by_chamber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid decisions filed under a former chamber name, by where they went."""
    valid, _ = valid_and_quarantine(spark, tables_dir)
    return reports.former_name_matches(valid)


def number_match_misassignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions a lookup by chamber number would send to the wrong chamber."""
    valid, _ = valid_and_quarantine(spark, tables_dir)
    return reports.number_match_misassignments(valid)


def reconcile_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows -> distinct ids -> treated -> valid / quarantine -> gold, in one row.

    Raw and gold rows are tagged and unioned, and one aggregate counts every
    stage: a single job whose shuffles carry only partial counts and the
    distinct trimmed ids.
    """
    raw = read_decisions(spark, tables_dir).select(
        F.lit("raw").alias("stage"), trim_spaces(F.col("_id")).alias("id"),
        F.lit(None).cast("string").alias("motivo_invalido"), F.lit(None).cast("boolean").alias("antigo"),
    )
    treated_df = treated(spark, tables_dir)
    valid, _ = court.quarantine_decisions(treated_df)
    stages = raw.unionByName(
        treated_df.select(F.lit("treated").alias("stage"), F.col("id_documento").alias("id"),
                          "motivo_invalido", F.lit(None).cast("boolean").alias("antigo"))
    ).unionByName(
        court.build_gold(valid).select(F.lit("gold").alias("stage"), F.col("id_documento").alias("id"),
                                       F.lit(None).cast("string").alias("motivo_invalido"),
                                       F.col("veio_de_nome_antigo").alias("antigo"))
    )
    is_stage = {name: F.col("stage") == name for name in ("raw", "treated", "gold")}
    invalid = F.col("motivo_invalido").isNotNull()
    return stages.agg(
        F.count_if(is_stage["raw"]).alias("linhas_brutas"),
        F.count_distinct(F.when(is_stage["raw"], F.col("id"))).alias("ids_distintos"),
        F.count_if(is_stage["treated"]).alias("tratadas"),
        F.count_if(is_stage["treated"] & ~invalid).alias("validas"),
        F.count_if(is_stage["treated"] & invalid).alias("quarentena"),
        F.count_if(is_stage["gold"]).alias("gold"),
        F.count_if(is_stage["gold"] & F.col("antigo")).alias("por_nome_antigo"),
    )


# --- data checks --------------------------------------------------------------------


def court_tables(spark: SparkSession, tables_dir: str) -> checks.CourtTables:
    """The published chamber dimension and treated table, and what follows from them row by row.

    Checks read what analysts read. Nothing is written unless the sources have changed
    since the tables were published.
    """
    valid, rejected = court.quarantine_decisions(published_treated(spark, tables_dir))
    return checks.CourtTables(published_chambers(spark, tables_dir), valid, rejected, court.build_gold(valid))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null checks: null rows per checked column, zeros included."""
    return checks.not_null_counts(court_tables(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness checks: values seen more than once."""
    return checks.unique_violations(court_tables(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-list checks: values outside each list, with counts."""
    return checks.accepted_violations(court_tables(spark, tables_dir))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid decisions naming a law chamber missing from the dimension."""
    return checks.relationship_violations(court_tables(spark, tables_dir))


def check_no_former_chamber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid decisions still carrying an untranslated former civil-chamber name."""
    return checks.former_chamber_violations(court_tables(spark, tables_dir))


def run_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 18 checks with failure counts and verdicts."""
    return checks.quality_suite(court_tables(spark, tables_dir))


# --- extract, layers and revisions --------------------------------------------------


def read_extract_allow_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export with only the allow-listed columns (fails naming missing ones)."""
    return read_decisions(spark, tables_dir)


def snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, exact single-judge rows and latest UTC date of the raw export."""
    return reports.snapshot_summary(read_decisions(spark, tables_dir))


def text_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the extract as text CSV in a fresh shared folder and read it back."""
    path = fresh_dir(spark, "csv") + "/decisoes.csv"
    write_text_csv(read_decisions(spark, tables_dir), path)
    return read_text_csv(spark, path, EXTRACT_COLUMNS)


def build_layers(spark: SparkSession, tables_dir: str) -> pipeline.Build:
    """Publish raw (the 11 extract columns and the crosswalk in force), bronze,
    silver and gold in a fresh shared folder, with the checks."""
    root = fresh_dir(spark, "layers")
    raw_chambers = pipeline.chamber_rows(read_deliveries(spark, tables_dir))
    return pipeline.build_layers(spark, root, read_decisions(spark, tables_dir), raw_chambers)


def build_layers_with_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every layer with the checks; returns the published gold table."""
    return build_layers(spark, tables_dir).gold


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every published table, layer by layer."""
    return layers.layer_counts(spark, build_layers(spark, tables_dir).root)


# An analyst's question over the published layers: yearly single-judge share
# per area, with the share of decisions that came in under a former chamber name.
ADHOC_QUESTION = """
SELECT area, substr(mes, 1, 4) AS ano, count(*) AS decisoes,
       round(100.0 * avg(flag_monocratica), 1) AS pct_monocratica,
       round(100.0 * avg(CASE WHEN veio_de_nome_antigo THEN 1 ELSE 0 END), 1) AS pct_nome_antigo
FROM gold_decisoes
GROUP BY area, substr(mes, 1, 4)
ORDER BY area, ano
"""


def adhoc_sql_over_layers(spark: SparkSession, tables_dir: str, sql: str = ADHOC_QUESTION) -> DataFrame:
    """Run an analyst's SQL over the published layers (a yearly share by default)."""
    return layers.query(spark, build_layers(spark, tables_dir).root, sql)


def merged_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export with every decision of the re-export replaced by its new rows."""
    return replace_by_key(
        read_decisions(spark, tables_dir), read_revisions(spark, tables_dir), trim_spaces(F.col("_id"))
    )


def upsert_revisions_into_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the re-export into the published tables: revised decisions replaced,
    new ones inserted, the rest as before (equal to a rebuild from the merge).

    Only the re-export is treated anew; the published treated table loses the ids
    that it holds. The valid, quarantine and gold tables follow. Merging the same
    re-export twice changes nothing, so a table that holds it already will do as well.
    """
    root, state = current_layers(spark), source_state(spark, tables_dir, DECISIONS, REVISIONS, DELIVERIES)
    before = layers.read_if_made_from(spark, root, "silver", pipeline.SILVER_TREATED, state)
    if before is None:
        before = published_treated(spark, tables_dir)
    revised = court.treat_decisions(read_revisions(spark, tables_dir), chambers(spark, tables_dir))
    merged = replace_by_key(before, cut_lineage(revised), F.col("id_documento"))
    merged = layers.publish(merged, root, "silver", pipeline.SILVER_TREATED, state)
    valid, rejected = court.quarantine_decisions(merged)
    layers.publish_together([
        (valid, root, "silver", pipeline.SILVER_VALID), (rejected, root, "silver", pipeline.SILVER_QUARANTINE),
        (court.build_gold(valid), root, "gold", pipeline.GOLD),
    ])
    return merged


def quarantine_correction_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the export team has to correct: every fault still there after the re-export, with its raw text.

    ``reenviada`` marks decisions that the re-export sent again and that are still at fault.
    """
    sent_again = replace_by_key(
        read_decisions(spark, tables_dir).withColumn("reenviada", F.lit(False)),
        read_revisions(spark, tables_dir).withColumn("reenviada", F.lit(True)),
        trim_spaces(F.col("_id")),
    )
    return court.faults(sent_again, chambers(spark, tables_dir), carry=("reenviada",))


def decision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state in which each decision of the feed stood, with the lots that began and ended it."""
    feed = spark.read.parquet(table_path(tables_dir, FEED))
    return history.decision_history(feed, chambers(spark, tables_dir))


def late_revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, counts and shares before and after applying the re-export.

    A revision replaces every row of its id, so each side is treated once: decisions
    of the export count before, and after unless revised; those of the re-export after.
    """
    revisions = read_revisions(spark, tables_dir)
    ids = revisions.select(trim_spaces(F.col("_id")).alias("id_documento"), F.lit(True).alias("revisada")).distinct()
    earlier = gold(spark, tables_dir).join(ids, "id_documento", "left")
    newer = court.gold_from_raw(revisions, chambers(spark, tables_dir))
    return reports.rate_change(
        earlier.select("area", reports.FLAG, F.lit(True).alias("antes"), F.col("revisada").isNull().alias("depois"))
        .unionByName(newer.select("area", reports.FLAG, F.lit(False).alias("antes"), F.lit(True).alias("depois")))
    )


# --- extract preparation and sampling -----------------------------------------------


def inject_extract_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract with seeded defects (seed 42): n + max(1, floor(0.005 n)) rows."""
    return extract_plan.inject_extract_defects(read_decisions(spark, tables_dir))


def cut_first_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-load batch: the oldest 80% of the extract by decision time."""
    rows, _ = extract_plan.cut_first_batch(read_decisions(spark, tables_dir))
    return rows


def approx_first_batch_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 80% cut of decision time and the rows at or below it."""
    return extract_plan.approx_first_batch_cut(read_decisions(spark, tables_dir))


def prepare_extract_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both delivery files to a fresh shared folder and read them back,
    tagged with their batch number."""
    lote1, lote2 = extract_plan.prepare_batches(read_decisions(spark, tables_dir), fresh_dir(spark, "batches"))
    return read_text_csv(spark, lote1, EXTRACT_COLUMNS).select(F.lit(1).alias("lote"), "*").unionByName(
        read_text_csv(spark, lote2, EXTRACT_COLUMNS).select(F.lit(2).alias("lote"), "*")
    )


def sample_decisions_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded (42) audit sample of up to 50 valid decisions per area."""
    return stratified_sample(gold(spark, tables_dir), "area", "id_documento", 50, seed=42)


def approx_distinct_cases_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-empty case numbers per area (HyperLogLog++, ~1% error)."""
    g = gold(spark, tables_dir)
    cases = F.col("processo_cnj")
    return (
        g.where(cases.isNotNull() & (cases != ""))
        .groupBy("area")
        .agg(F.approx_count_distinct(cases, rsd=0.01).cast("bigint").alias("processos"))
    )


# --- rename chains and the propensity model -----------------------------------------


def resolve_rename_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chamber name followed through every delivery's renames to its end."""
    nodes, edges = court.rename_edges(read_deliveries(spark, tables_dir))
    return follow_edges(nodes, edges)


def single_judge_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid decision scored, out of fold, by a logistic model of the single-judge flag."""
    return propensity.score_held_out(gold(spark, tables_dir))


def report_rate_by_chamber_and_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions and single-judge share per chamber, area and month."""
    return reports.rate_by_chamber_and_month(gold(spark, tables_dir))


def quarantine_reason_by_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined decisions per reason and deciding body."""
    _, rejected = valid_and_quarantine(spark, tables_dir)
    return reports.quarantine_reason_by_body(rejected)


def report_rate_by_judge_and_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-judge share per judge and month, beside that of the rest of the chamber."""
    return reports.rate_by_judge_and_month(gold(spark, tables_dir))


def chamber_rate_adjusted_for_appeals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-judge decisions per chamber against what its mix of appeals leads to expect."""
    return reports.rate_adjusted_for_appeals(gold(spark, tables_dir))


def panel_judgment_after_single_judge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how soon a chamber's single-judge decisions are followed by a panel judgment."""
    return reports.panel_follow_ups(gold(spark, tables_dir))


# --- chambers -----------------------------------------------------------------------


def build_crosswalk_from_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosswalk that the export's body names state, and where the one in force lacks it."""
    cleaned = court.clean_decisions(court.dedup_decisions(read_decisions(spark, tables_dir)).drop("id_documento"))
    return chamber_reports.crosswalk_from_names(cleaned, chambers(spark, tables_dir))


def case_age_by_decision_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old cases are when a single judge decides them, and when a panel does."""
    return chamber_reports.case_age_by_type(gold(spark, tables_dir))


def cases_after_former_chambers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which current chambers the cases of former civil chambers went on."""
    valid, _ = valid_and_quarantine(spark, tables_dir)
    return chamber_reports.cases_after_former_chambers(valid, chambers(spark, tables_dir))


def chamber_rate_apart_from_judges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-judge share that each chamber would have with average judges."""
    return chamber_reports.rate_apart_from_judges(gold(spark, tables_dir))


def chamber_workload_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chamber's decisions over twelve months, per judge and within its area."""
    return chamber_reports.workload_by_month(gold(spark, tables_dir))
