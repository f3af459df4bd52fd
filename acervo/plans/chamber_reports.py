"""Reports on the chambers themselves: their names, cases, workload and judges."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.functions import contains_text
from acervo.plans.court import LAW_CHAMBER_MARKERS
from acervo.plans.reports import FLAG

CHAMBER = ("orgao_julgador", "area")

#: Feminine ordinals of the tens and units.
TENS = ("DECIMA", "VIGESIMA", "TRIGESIMA", "QUADRAGESIMA", "QUINQUAGESIMA", "SEXAGESIMA", "SEPTUAGESIMA", "OCTOGESIMA", "NONAGESIMA")
UNITS = ("PRIMEIRA", "SEGUNDA", "TERCEIRA", "QUARTA", "QUINTA", "SEXTA", "SETIMA", "OITAVA", "NONA")

#: A case number: sequence, check digits, filing year, branch, court and origin.
CASE_NUMBER = r"\A[0-9]{7}-[0-9]{2}\.[0-9]{4}\.[0-9]\.[0-9]{2}\.[0-9]{4}\z"


def former_civil_chamber(number: Column) -> Column:
    """Name of the civil chamber that had this number; null outside 1 to 99."""
    tens, units = (F.get(F.array(F.lit(None), *map(F.lit, words)), at.cast("int")) for words, at in ((TENS, F.floor(number / 10)), (UNITS, number % 10)))
    return F.when(number.between(1, 99), F.concat_ws(" ", tens, units, F.lit("CAMARA CIVEL")))


def crosswalk_from_names(decisions: DataFrame, chambers: DataFrame) -> DataFrame:
    """The chamber crosswalk that the decisions' own body names state, beside the one in force.

    Names like "... (ANTIGA 5ª CAMARA CIVEL)" state which number a chamber had. Each pair of
    chamber and number that a name states or ``chambers`` lists is one row, conflicting ones
    too; a chamber without any number has one row with null. ``decisions`` are cleaned,
    one row per decision. Names are counted before their numbers are taken apart.
    """
    stated = F.array_distinct(F.regexp_extract_all("orgao_original", F.lit(r"\(ANTIGA ([1-9][0-9]?)ª"), 1)).cast("array<int>")
    names = decisions.where("camara_nova is not null").groupBy(F.col("camara_nova").alias("camara"), "orgao_original").agg(F.count("*").alias("n"))
    none, number = F.lit(0).cast("long"), F.lit(None).cast("int")
    sides = (
        names.select("camara", number.alias("antiga_numero"), F.col("n").alias("da_camara"), none.alias("do_numero"), F.lit(False).alias("no_depara"))
        .union(names.select("camara", F.explode(stated), none, "n", F.lit(False)))
        .union(chambers.where("camara is not null").select("camara", "antiga_numero", none, none, F.lit(True)))
    )
    pairs = sides.groupBy("camara", "antiga_numero").agg(F.sum("da_camara").alias("da_camara"), F.sum("do_numero").alias("decisoes_numero"), F.max("no_depara").alias("no_depara"))
    chamber = Window.partitionBy("camara")
    counted = pairs.select("*", F.sum("da_camara").over(chamber).alias("decisoes_camara"), F.max("antiga_numero").over(chamber).alias("algum"))
    return counted.where("antiga_numero is not null or no_depara or algum is null").select(
        "camara", "antiga_numero",
        F.when(contains_text(F.col("camara"), "DIREITO PUBLICO"), "PUBLICO").when(contains_text(F.col("camara"), "DIREITO PRIVADO"), "PRIVADO").alias("area"),
        former_civil_chamber(F.col("antiga_numero")).alias("nome_antigo"),
        "decisoes_camara", "decisoes_numero", "no_depara",
    ).orderBy("camara", F.asc_nulls_first("antiga_numero"))


def case_age_by_type(gold: DataFrame) -> DataFrame:
    """Mean age of cases, in calendar years since filing, when a single judge and when a panel decides.

    Per area and appeal type. The filing year stands in the case number; decisions whose
    number has another form, or lies in a later year, have no age and are counted apart.
    """
    case = F.col("processo_cnj")
    years = F.year("data_movimento") - F.when(case.rlike(CASE_NUMBER), F.substring(case, 12, 4).cast("int"))
    aged = gold.select("area", "grupo_classe", FLAG, F.when(years >= 0, years).alias("idade"))
    alone, panel = (F.avg(F.when(F.col(FLAG) == flag, F.col("idade"))) for flag in (1, 0))
    return aged.groupBy("area", "grupo_classe").agg(
        F.count("*").alias("decisoes"), F.count_if(F.col("idade").isNull()).alias("sem_idade"),
        alone.alias("idade_monocratica"), panel.alias("idade_colegiado"), (alone - panel).alias("diferenca"),
    ).orderBy("area", "grupo_classe")


def cases_after_former_chambers(valid: DataFrame, chambers: DataFrame) -> DataFrame:
    """In which current chambers the cases of former civil chambers went on.

    ``sucessora`` marks the chamber that the crosswalk names as successor; cases that went on
    elsewhere speak against it. A case goes on when the current chamber decides in it on a
    later day, so the first day under the former name and the last one in the chamber tell.
    """
    body = F.col("orgao_original")
    current = contains_text(body, LAW_CHAMBER_MARKERS[0]) | contains_text(body, LAW_CHAMBER_MARKERS[1])
    cases = valid.where("processo_cnj <> ''")
    before = cases.where(~current & body.endswith("CAMARA CIVEL")).groupBy("processo_cnj", "orgao_original").agg(F.min("data_movimento").alias("desde"))
    after = cases.where(current).groupBy("processo_cnj", F.col("orgao_julgador").alias("orgao_seguinte"), F.col("area").alias("area_seguinte")).agg(F.max("data_movimento").alias("ate"))
    # Each case counts once in an area and once in all: where its first row stands.
    case = Window.partitionBy("processo_cnj", "orgao_original").orderBy("area_seguinte", "orgao_seguinte")
    moved = before.join(after, "processo_cnj").where("desde < ate").select(
        "orgao_original", "orgao_seguinte", "area_seguinte", F.row_number().over(case).alias("lugar"),
        F.rank().over(case.orderBy("area_seguinte")).alias("lugar_da_area"),
    )
    counts = moved.groupBy("orgao_original", "orgao_seguinte", "area_seguinte").agg(
        F.count("*").alias("processos"), F.count_if(F.col("lugar") == F.col("lugar_da_area")).alias("na_area"), F.count_if(F.col("lugar") == 1).alias("ao_todo"),
    )
    listed = chambers.where("camara is not null and nome_antigo is not null").select(F.col("nome_antigo").alias("orgao_original"), F.col("camara").alias("orgao_seguinte"), F.lit(True).alias("sucessora")).distinct()
    name = Window.partitionBy("orgao_original")
    return (
        counts.withColumn("processos_na_area", F.sum("na_area").over(Window.partitionBy("orgao_original", "area_seguinte")))
        .withColumn("processos_total", F.sum("ao_todo").over(name))
        .join(listed, ["orgao_original", "orgao_seguinte"], "left")
        .select("orgao_original", "orgao_seguinte", "area_seguinte", "processos", "processos_na_area", "processos_total", F.coalesce("sucessora", F.lit(False)).alias("sucessora"))
        .orderBy("orgao_original", F.desc("processos"), "orgao_seguinte", "area_seguinte")
    )


def workload_by_month(gold: DataFrame) -> DataFrame:
    """Each chamber's decisions over twelve months, per judge, against the year before and within its area.

    Rows are the months in which the chamber decided. A judge counts as present from a month
    with decisions until eleven months later or the next such month, whichever comes first;
    the running sum of arrivals and departures is then the number of distinct judges of the
    last twelve months, without gathering them.
    """
    month = (F.year("data_movimento") * 12 + F.month("data_movimento")).alias("n_mes")
    judged = gold.groupBy(*CHAMBER, "cod_relator", month, "mes").agg(F.count("*").alias("decisoes"))
    again = F.lead("n_mes").over(Window.partitionBy(*CHAMBER, "cod_relator").orderBy("n_mes"))
    known = F.col("cod_relator").isNotNull()
    arrival = F.struct("n_mes", "mes", "decisoes", F.when(known, F.col("decisoes")).otherwise(0).alias("com_relator"), known.cast("long").alias("relatores"))
    departure = F.struct(
        F.least(F.col("n_mes") + 12, "again").alias("n_mes"), F.lit(None).cast("string").alias("mes"),
        F.lit(0).cast("long").alias("decisoes"), F.lit(0).cast("long").alias("com_relator"), (-known.cast("long")).alias("relatores"),
    )
    changes = judged.withColumn("again", again).select(*CHAMBER, F.inline(F.array(arrival, departure)))
    months = changes.groupBy(*CHAMBER, "n_mes").agg(F.max("mes").alias("mes"), *(F.sum(name).alias(name) for name in ("decisoes", "com_relator", "relatores")))
    chamber, area = Window.partitionBy(*CHAMBER).orderBy("n_mes"), Window.partitionBy("area").orderBy("n_mes")
    year = chamber.rangeBetween(-11, 0)
    judges = F.sum("relatores").over(chamber.rangeBetween(Window.unboundedPreceding, 0))
    summed = months.select(
        *CHAMBER, "mes", "decisoes", F.sum("decisoes").over(year).alias("decisoes_12m"),
        F.coalesce(F.sum("decisoes").over(chamber.rangeBetween(-23, -12)), F.lit(0)).alias("decisoes_12m_antes"),
        judges.alias("relatores_12m"), F.sum("com_relator").over(year).alias("com_relator"), F.sum("decisoes").over(area.rangeBetween(-11, 0)).alias("da_area"),
    )
    return summed.where("decisoes > 0").select(
        *CHAMBER, "mes", "decisoes", "decisoes_12m", "decisoes_12m_antes", "relatores_12m",
        F.when(F.col("relatores_12m") > 0, F.col("com_relator") / F.col("relatores_12m")).alias("por_relator_12m"),
        (100 * F.col("decisoes_12m") / F.col("da_area")).alias("pct_da_area_12m"),
    ).orderBy(F.asc_nulls_last("orgao_julgador"), "area", "mes")


def separate_shares(chamber: np.ndarray, judge: np.ndarray, rows: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares share of each chamber apart from its judges, and the group it is comparable in.

    Entry ``i`` says that ``judge[i]`` took ``rows[i]`` decisions in ``chamber[i]``, ``flags[i]``
    of them alone. For given shares, each judge's best deviation is a mean, which leaves
    equations in the shares only; conjugate gradients solve them without forming a matrix.
    Chambers linked through judges are a group, in which deviations average 0 over decisions.
    """
    total, by_judge = np.bincount(chamber, rows), np.bincount(judge, rows)

    def apart(values: np.ndarray) -> np.ndarray:
        """Sums per chamber of ``values`` less each judge's mean."""
        return np.bincount(chamber, values - rows * (np.bincount(judge, values) / by_judge)[judge])

    group = np.arange(len(total))
    while True:
        lowest = np.full(len(by_judge), len(total))
        np.minimum.at(lowest, judge, group[chamber])
        nearer = group.copy()
        np.minimum.at(nearer, chamber, lowest[judge])
        if (nearer == group).all():
            break
        group = nearer
    share = np.bincount(chamber, flags) / total
    rest = apart(flags - rows * share[chamber])
    step = scaled = rest / total
    for _ in range(100 * len(total)):
        size = rest @ scaled
        if np.abs(scaled).max() < 1e-13:
            break
        moved = apart(rows * step[chamber])
        if step @ moved <= 0:
            break
        length = size / (step @ moved)
        share, rest = share + length * step, rest - length * moved
        scaled = rest / total
        step = scaled + (rest @ scaled) / size * step
    missing = np.bincount(group, np.bincount(chamber, flags) - total * share, len(total)) / np.maximum(np.bincount(group, total, len(total)), 1)
    return share + missing[group], group


def rate_apart_from_judges(gold: DataFrame) -> DataFrame:
    """The single-judge share that each chamber would have with average judges.

    Decisions without a judge are left out. ``pct_ajustada`` may lie outside 0 to 100, and only
    chambers with the same ``grupo`` can be compared. Spark counts the decisions; the
    equations are solved in one task from one row per judge and chamber, whose number
    depends on the court's staff and not on its decisions.
    """
    staff = gold.where("cod_relator is not null").groupBy(*CHAMBER, "cod_relator").agg(F.count("*").alias("decisoes"), F.sum(FLAG).alias("monocraticas"), F.lit(0).alias("corte"))

    def solve(cells: pd.DataFrame) -> pd.DataFrame:
        chamber = cells.groupby(list(CHAMBER), dropna=False).ngroup().to_numpy()
        share, group = separate_shares(chamber, pd.factorize(cells["cod_relator"])[0], cells["decisoes"].to_numpy(float), cells["monocraticas"].to_numpy(float))
        sums = cells.assign(n=chamber).groupby("n").agg({**dict.fromkeys(CHAMBER, lambda names: names.iloc[0]), "decisoes": "sum", "cod_relator": "size", "monocraticas": "sum"})
        return pd.DataFrame({
            **{name: sums[name] for name in CHAMBER}, "grupo": group, "decisoes": sums["decisoes"], "relatores": sums["cod_relator"],
            "pct_monocratica": 100 * sums["monocraticas"] / sums["decisoes"], "pct_ajustada": 100 * share,
        })

    schema = "orgao_julgador string, area string, grupo long, decisoes long, relatores long, pct_monocratica double, pct_ajustada double"
    return staff.groupBy("corte").applyInPandas(solve, schema).orderBy("grupo", F.desc("pct_ajustada"), "orgao_julgador", "area")
