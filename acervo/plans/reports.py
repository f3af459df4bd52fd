"""Single-judge rate reports over the gold table, and audits of the resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.functions import epoch_ms_to_date, extract_epoch_ms, month_key, percent
from acervo.operators.reports import rate_by

FLAG = "flag_monocratica"


def rate_by_area(gold: DataFrame) -> DataFrame:
    """Flagship: decisions, single-judge decisions and their share per area."""
    return rate_by(
        gold,
        ["area"],
        FLAG,
        sum_name="monocraticas",
        order_by=[F.desc("pct_monocratica"), F.asc("area")],
    )


def rate_by_chamber(gold: DataFrame) -> DataFrame:
    return rate_by(
        gold,
        ["orgao_julgador", "area"],
        FLAG,
        order_by=[
            F.desc("pct_monocratica"),
            F.desc("decisoes"),
            F.asc_nulls_last("orgao_julgador"),
            F.asc("area"),
        ],
    )


def rate_by_class(gold: DataFrame) -> DataFrame:
    return rate_by(
        gold,
        ["grupo_classe", "area"],
        FLAG,
        order_by=[F.asc("grupo_classe"), F.desc("pct_monocratica"), F.asc("area")],
    )


def rate_by_month(gold: DataFrame) -> DataFrame:
    """Months without decisions are absent; late rows count in their own month."""
    return rate_by(
        gold, ["mes", "area"], FLAG, order_by=[F.asc("mes"), F.desc("area")]
    )


def rate_by_judge(gold: DataFrame) -> DataFrame:
    """Per reporting-judge code (null is one group), with the areas it decided in.

    The judge pool is long-tailed; both aggregates are partial before the
    shuffle, and the distinct-area count is over at most four values.
    """
    agg = gold.groupBy("cod_relator").agg(
        F.count(F.lit(1)).alias("decisoes"),
        F.sum(F.col(FLAG).cast("bigint")).alias("__flags"),
        F.count_distinct("area").cast("int").alias("areas"),
    )
    return agg.select(
        "cod_relator",
        "decisoes",
        F.col("__flags").cast("int").alias("monocraticas"),
        percent(F.col("__flags"), F.col("decisoes")).alias("pct_monocratica"),
        "areas",
    ).orderBy(F.desc("decisoes"), F.asc_nulls_last("cod_relator"))


def monthly_share_change(by_month: DataFrame) -> DataFrame:
    """Each area's monthly share and its change from the area's previous month present.

    The window is partitioned by area over the (small) monthly report, one row
    per (area, month), so no partition holds more than the months of one area.
    """
    w = Window.partitionBy("area").orderBy("mes")
    return by_month.select(
        "area",
        "mes",
        "decisoes",
        "pct_monocratica",
        F.lag("mes").over(w).alias("mes_anterior"),
        (F.col("pct_monocratica") - F.lag("pct_monocratica").over(w)).alias("variacao"),
    ).orderBy("area", "mes")


def quarantine_reason_counts(treated: DataFrame) -> DataFrame:
    """Quarantined decisions per reason and month, with their share of all treated rows.

    One aggregate over the treated rows, valid rows folded into a single group;
    the total is a sum over that small aggregated result (at most reasons x
    months rows), so no scalar has to travel through the driver.
    """
    reason = F.col("motivo_invalido")
    counts = treated.groupBy(
        reason, F.when(reason.isNotNull(), month_key(F.col("data_movimento"))).alias("mes")
    ).agg(F.count(F.lit(1)).alias("decisoes"))
    total = F.sum("decisoes").over(Window.partitionBy())
    with_total = counts.select("*", total.alias("__n"))
    return with_total.where(reason.isNotNull()).select(
        "motivo_invalido",
        "mes",
        "decisoes",
        percent(F.col("decisoes"), F.col("__n"), 2).alias("share_pct"),
    ).orderBy("motivo_invalido", F.asc_nulls_first("mes"))


def former_name_matches(valid: DataFrame) -> DataFrame:
    """Valid decisions filed under a former chamber name, by where they went."""
    return (
        valid.where(F.col("veio_de_nome_antigo"))
        .groupBy("orgao_original", "orgao_julgador", "area")
        .agg(F.count(F.lit(1)).alias("decisoes"))
        .orderBy(F.desc("decisoes"), "orgao_original", "orgao_julgador", "area")
    )


def number_match_misassignments(valid: DataFrame) -> DataFrame:
    """Former-name decisions that a lookup by chamber number would misplace.

    The former name's ordinal words (the name without ' CAMARA CIVEL') must
    open the current chamber's name for the number to be a safe key; rows where
    it does not are counted per (former name, current chamber).
    """
    prefix = F.regexp_replace(F.col("orgao_original"), r" CAMARA CIVEL\z", "")
    misassigned = ~F.coalesce(
        F.col("orgao_julgador").startswith(F.concat(prefix, F.lit(" CAMARA"))), F.lit(False)
    )
    return (
        valid.where(F.col("veio_de_nome_antigo") & misassigned)
        .groupBy("orgao_original", "orgao_julgador")
        .agg(F.count(F.lit(1)).alias("decisoes"))
        .orderBy(F.desc("decisoes"), "orgao_original", "orgao_julgador")
    )


def snapshot_summary(raw: DataFrame) -> DataFrame:
    """Raw-row summary of a decisions snapshot, repeats included, in one pass:
    rows, rows typed exactly 'Decisão monocrática' (no folding), and the latest
    valid decision date in UTC (offset 0, unlike the court's UTC-3 dates)."""
    day_utc = epoch_ms_to_date(extract_epoch_ms(F.col("DtHrMov")), offset_hours=0)
    return raw.agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("DescrTipDoc") == "Decisão monocrática").alias("monocraticas"),
        F.max(day_utc).alias("data_mais_recente"),
    )


def rate_change(decisions: DataFrame) -> DataFrame:
    """Per area, counts and shares before and after a change, and the change in counts.

    ``decisions`` are gold rows flagged ``antes`` and ``depois``, for the sides they
    count on. A side without decisions has 0 of them and a null share.
    """

    def side(name: str) -> list[Column]:
        rows = F.count_if(F.col(name))
        flags = F.coalesce(F.sum(F.when(F.col(name), F.col(FLAG).cast("bigint"))), F.lit(0))
        return [rows.alias(f"decisoes_{name}"), flags.alias(f"flags_{name}")]

    def share(name: str) -> Column:
        return percent(F.col(f"flags_{name}"), F.col(f"decisoes_{name}")).alias(f"pct_{name}")

    counts = decisions.groupBy("area").agg(*side("antes"), *side("depois"))
    return counts.where((F.col("decisoes_antes") > 0) | (F.col("decisoes_depois") > 0)).select(
        "area", "decisoes_antes", share("antes"), "decisoes_depois", share("depois"),
        (F.col("decisoes_depois") - F.col("decisoes_antes")).alias("delta_decisoes"),
    ).orderBy("area")


def rate_by_chamber_and_month(gold: DataFrame) -> DataFrame:
    """Single-judge share per chamber, area and month: whether a chamber's rate
    moved, for instance after it absorbed a renamed civil chamber."""
    return rate_by(
        gold,
        ["orgao_julgador", "area", "mes"],
        FLAG,
        order_by=[F.asc_nulls_last("orgao_julgador"), F.asc("area"), F.asc("mes")],
    )


def quarantine_reason_by_body(quarantine: DataFrame) -> DataFrame:
    """Quarantined decisions per reason and normalised deciding body, most first:
    which bodies the export team should look at."""
    return (
        quarantine.groupBy("motivo_invalido", "orgao_original")
        .agg(F.count(F.lit(1)).alias("decisoes"))
        .orderBy(F.desc("decisoes"), "motivo_invalido", F.asc_nulls_last("orgao_original"))
    )


def rate_by_judge_and_month(gold: DataFrame) -> DataFrame:
    """Single-judge share per chamber, month and judge, beside the chamber's share with
    and without that judge: whether one judge's habits drive the monthly swings.

    The windows run over the aggregated rows, one per judge of a chamber's month.
    """
    month = ["orgao_julgador", "area", "mes"]
    counts = gold.groupBy(*month, "cod_relator").agg(
        F.count(F.lit(1)).alias("decisoes"), F.sum(F.col(FLAG).cast("bigint")).alias("monocraticas")
    )
    rows, flags = F.col("decisoes"), F.col("monocraticas")
    counts = counts.select(
        "*", *(F.sum(c).over(Window.partitionBy(*month)).alias(f"{c}_camara") for c in ("decisoes", "monocraticas"))
    )
    all_rows, all_flags = F.col("decisoes_camara"), F.col("monocraticas_camara")
    return counts.select(
        *month, "cod_relator", "decisoes", "monocraticas",
        percent(flags, rows).alias("pct_monocratica"),
        percent(all_flags, all_rows).alias("pct_camara"),
        percent(all_flags - flags, all_rows - rows).alias("pct_sem_relator"),
    ).orderBy(*(F.asc_nulls_last(c) for c in (*month, "cod_relator")))


def rate_adjusted_for_appeals(gold: DataFrame) -> DataFrame:
    """Single-judge decisions per chamber, those expected if it decided each appeal type
    as often by a single judge as its area does, and their ratio (null if none are expected)."""
    counts = gold.groupBy("orgao_julgador", "area", "grupo_classe").agg(
        F.count(F.lit(1)).alias("decisoes"), F.sum(F.col(FLAG).cast("bigint")).alias("monocraticas")
    )
    peers = Window.partitionBy("area", "grupo_classe")
    usual = F.sum("monocraticas").over(peers) / F.sum("decisoes").over(peers)
    return (
        counts.withColumn("esperadas", F.col("decisoes") * usual)
        .groupBy("orgao_julgador", "area")
        .agg(*(F.sum(c).alias(c) for c in ("decisoes", "monocraticas", "esperadas")))
        .withColumn("razao", F.when(F.col("esperadas") > 0, F.col("monocraticas") / F.col("esperadas")))
        .orderBy(F.asc_nulls_last("orgao_julgador"), "area")
    )


def panel_follow_ups(gold: DataFrame) -> DataFrame:
    """Per chamber, how many single-judge decisions a later panel judgment in the same
    case followed, and the median number of days until the first one.

    Decisions are counted per case, day and chamber first, so a case with very many of
    them costs its window no more than one row for each day and chamber.
    """
    days = (
        gold.where(F.col("processo_cnj") != "")
        .groupBy("processo_cnj", F.unix_date("data_movimento").alias("dia"), "orgao_julgador", "area")
        .agg(F.sum(F.col(FLAG).cast("bigint")).alias("monocraticas"), F.count_if(F.col(FLAG) == 0).alias("colegiadas"))
    )
    # Latest day first: the frame then grows from row to row.
    later = Window.partitionBy("processo_cnj").orderBy(-F.col("dia")).rangeBetween(Window.unboundedPreceding, -1)
    wait = F.min(F.when(F.col("colegiadas") > 0, F.col("dia"))).over(later) - F.col("dia")
    followed = F.when(F.col("espera").isNotNull(), F.col("monocraticas")).otherwise(0)
    return (
        days.withColumn("espera", wait)
        .where(F.col("monocraticas") > 0)
        .groupBy("orgao_julgador", "area")
        .agg(
            F.sum("monocraticas").alias("monocraticas"),
            F.sum(followed).alias("com_colegiado"),
            F.percentile("espera", 0.5, F.col("monocraticas")).alias("dias_mediana"),
        )
        .select(
            "orgao_julgador", "area", "monocraticas", "com_colegiado",
            percent(F.col("com_colegiado"), F.col("monocraticas")).alias("pct_com_colegiado"), "dias_mediana",
        )
        .orderBy(F.asc_nulls_last("orgao_julgador"), "area")
    )
