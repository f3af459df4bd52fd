"""Court-decision curation rules composed from the generic operators.

The worked example of the library: appellate decisions arrive as an all-text
export; they are deduplicated, cleaned, typed, resolved to the current chamber
through a crosswalk of renamed chambers, tagged with a quarantine reason, split
into valid and rejected rows, and condensed into a consumption (gold) table
whose single-judge flag feeds the rate reports.

Every step is a lazy ``DataFrame -> DataFrame`` function of built-in Spark
expressions: the only shuffle before the reports is the deduplication, and the
chamber dimension is broadcast if its bytes allow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions import (
    contains_text,
    epoch_ms_to_date,
    extract_epoch_ms,
    month_key,
    normalize_text,
    safe_int,
    strip_parenthetical,
    trim_spaces,
)
from acervo.operators.dedup import dedup_first
from acervo.operators.lookup import lookup
from acervo.operators.quality import unique
from acervo.operators.rules import classify, conform, indicator, map_values, split_quarantine, tag_invalid
from acervo.session import cut_lineage
from acervo.sources.extract import EXTRACT_COLUMNS
from acervo.sources.json_records import flatten_records, latest_document

# Fields of one crosswalk element, in document order.
CROSSWALK_FIELDS = ("camara_atual", "area", "antiga_camara_civel", "nome_antigo")

# Closed vocabulary of decision types, after trimming, accent stripping and upper-casing.
DECISION_TYPES = {"ACORDAO": "ACORDAO", "DECISAO MONOCRATICA": "MONOCRATICA"}

# Appeal-type groups, the accepted values of ``grupo_classe``.
CLASS_GROUPS = (
    "APELACAO",
    "AGRAVO DE INSTRUMENTO",
    "OUTROS AGRAVOS",
    "REMESSA NECESSARIA",
    "OUTRAS CLASSES",
)

# Areas of law a decision can fall in, the accepted values of ``area``.
AREAS = ("PUBLICO", "PRIVADO", "CRIMINAL", "OUTROS")
CHAMBER_AREAS = ("PUBLICO", "PRIVADO")

# Quarantine reasons, in the order the rules are tried.
REASON_DATE = "DATA_MOVIMENTO_INVALIDA"
REASON_TYPE = "TIPO_DECISAO_DESCONHECIDO"
REASON_CLASS = "CLASSE_VAZIA"
REASON_CHAMBER = "CAMARA_FORA_DO_DEPARA"

# Body names that are law chambers and must be resolved through the crosswalk.
LAW_CHAMBER_MARKERS = ("CAMARA DE DIREITO PUBLICO", "CAMARA DE DIREITO PRIVADO")

TREATED_COLUMNS = (
    "id_documento",
    "cod_doc",
    "processo_cnj",
    "classe",
    "grupo_classe",
    "tipo_decisao",
    "data_movimento",
    "orgao_original",
    "orgao_julgador",
    "area",
    "veio_de_nome_antigo",
    "cod_relator",
    "motivo_invalido",
)

GOLD_COLUMNS = (
    "id_documento",
    "processo_cnj",
    "data_movimento",
    "mes",
    "orgao_julgador",
    "area",
    "veio_de_nome_antigo",
    "classe",
    "grupo_classe",
    "tipo_decisao",
    "flag_monocratica",
    "cod_relator",
)


# --- crosswalk -------------------------------------------------------------------


def flatten_deliveries(deliveries: DataFrame) -> DataFrame:
    """Every delivered crosswalk as text rows, one per chamber element.

    Columns: arquivo, recebido_em, posicao, camara_atual, area,
    antiga_camara_civel (decimal text), nome_antigo. Repeated deliveries are kept.
    """
    return flatten_records(
        deliveries, "camaras", CROSSWALK_FIELDS, keep=("arquivo", "recebido_em")
    )


def crosswalk_in_force(deliveries: DataFrame) -> DataFrame:
    """The elements of the latest delivery (greatest ``recebido_em``), typed as delivered."""
    latest = latest_document(deliveries, "recebido_em", "camaras")
    return latest.select(F.inline(F.col("camaras"))).select(*CROSSWALK_FIELDS)


def earlier_crosswalk(deliveries: DataFrame) -> DataFrame | None:
    """The elements of the latest delivery received before the one in force, if there is any."""
    received = F.unix_micros("recebido_em")
    times = deliveries.where("recebido_em is not null").select(received.alias("t")).distinct().orderBy(F.desc("t")).limit(2).collect()
    return crosswalk_in_force(deliveries.where(received == times[1].t)) if len(times) == 2 else None


def clean_chambers(elements: DataFrame) -> DataFrame:
    """The chamber dimension: one row per crosswalk element, no dedup.

    camara and nome_antigo are trimmed, accent-free and upper-case (inner spaces
    kept); area is trimmed and upper-case with accents kept; antiga_numero is an
    int. Works on typed or all-text elements alike.
    """
    return elements.select(
        normalize_text(F.col("camara_atual"), collapse=False).alias("camara"),
        normalize_text(F.col("area"), collapse=False, accents=False).alias("area"),
        safe_int(F.col("antiga_camara_civel").cast("string"), "int").alias("antiga_numero"),
        normalize_text(F.col("nome_antigo"), collapse=False).alias("nome_antigo"),
    )


def chambers_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """Chamber dimension built from the crosswalk in force."""
    return clean_chambers(crosswalk_in_force(deliveries))


# --- per-row cleaning ---------------------------------------------------------------


def class_group(classe: Column) -> Column:
    """Appeal-type group of a cleaned class; first match wins, never null."""
    return classify(
        [
            (classe.startswith("APELA"), "APELACAO"),
            (classe == "AGRAVO DE INSTRUMENTO", "AGRAVO DE INSTRUMENTO"),
            (classe.startswith("AGRAVO"), "OUTROS AGRAVOS"),
            (classe.isin("REMESSA NECESSARIA", "REEXAME NECESSARIO"), "REMESSA NECESSARIA"),
        ],
        "OUTRAS CLASSES",
    )


def clean_class(raw: Column) -> Column:
    return normalize_text(raw, collapse=True, accents=True, blank_to_null=True)


def decision_type(raw: Column) -> Column:
    """ACORDAO / MONOCRATICA after folding case and accents; inner spacing matters."""
    return map_values(normalize_text(raw, collapse=False), DECISION_TYPES)


def body_name(raw: Column) -> Column:
    """Deciding-body name: trimmed, whitespace runs collapsed, accent-free, upper."""
    return normalize_text(raw, collapse=True, accents=True)


def current_chamber_key(orgao_original: Column) -> Column:
    """Lookup key for law chambers: the name without any '(ANTIGA ...' suffix."""
    is_law_chamber = contains_text(orgao_original, LAW_CHAMBER_MARKERS[0]) | contains_text(
        orgao_original, LAW_CHAMBER_MARKERS[1]
    )
    return F.when(is_law_chamber, strip_parenthetical(orgao_original))


def decision_date(raw: Column) -> Column:
    return epoch_ms_to_date(extract_epoch_ms(raw), offset_hours=-3)


def clean_decisions(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cleaned and typed columns for each raw row (no dedup, no lookup).

    Returns _id, id_documento, cod_doc, processo_cnj, classe, grupo_classe,
    tipo_decisao, data_movimento, orgao_original, camara_nova and cod_relator.
    The raw text columns are not carried on: Spark matches names without regard
    to case, so raw ``Classe`` and clean ``classe`` cannot live side by side.
    ``carry`` names extra columns passed through unchanged.
    """
    # Two projections: the normalised texts first, then what derives from them,
    # so each regular-expression chain runs once per value (Catalyst keeps the
    # projections apart because the derived columns reuse expensive inputs).
    base = conform(
        raw,
        {
            "_id": "_id",
            "id_documento": trim_spaces(F.col("_id")),
            "cod_doc": safe_int(F.col("CodDoc"), "bigint"),
            "processo_cnj": trim_spaces(F.col("NumProcCnj")),
            "classe": clean_class(F.col("Classe")),
            "tipo_decisao": decision_type(F.col("DescrTipDoc")),
            "data_movimento": decision_date(F.col("DtHrMov")),
            "orgao_original": body_name(F.col("NomeOrgJulg")),
            "cod_relator": safe_int(F.col("CodMagRel"), "int"),
        },
        keep=carry,
    )
    return base.select(
        *carry,
        "_id",
        "id_documento",
        "cod_doc",
        "processo_cnj",
        "classe",
        class_group(F.col("classe")).alias("grupo_classe"),
        "tipo_decisao",
        "data_movimento",
        "orgao_original",
        current_chamber_key(F.col("orgao_original")).alias("camara_nova"),
        "cod_relator",
    )


def fallback_area(orgao_original: Column) -> Column:
    return classify(
        [
            (contains_text(orgao_original, "CRIMINAL"), "CRIMINAL"),
            (contains_text(orgao_original, "DIREITO PUBLICO"), "PUBLICO"),
            (contains_text(orgao_original, "DIREITO PRIVADO"), "PRIVADO"),
        ],
        "OUTROS",
    )


def resolve_chambers(cleaned: DataFrame, chambers: DataFrame) -> DataFrame:
    """Resolve bodies to current chambers: current name first, former name second.

    Adds orgao_julgador, area, veio_de_nome_antigo and casou_atual. The former
    name is matched on the whole normalised name, never on the chamber number.
    A name matching k chambers yields k rows (left-join semantics).
    """
    dim = chambers.select("camara", "area", "nome_antigo")
    joined = lookup(cleaned, dim, [("camara_nova", "camara")], "atual_")
    joined = lookup(joined, dim, [("orgao_original", "nome_antigo")], "antiga_")
    return joined.select(
        *cleaned.columns,
        F.coalesce("atual_camara", "antiga_camara", "orgao_original").alias("orgao_julgador"),
        F.coalesce("atual_area", "antiga_area", fallback_area(F.col("orgao_original"))).alias("area"),
        F.col("antiga_nome_antigo").isNotNull().alias("veio_de_nome_antigo"),
        F.col("atual_camara").isNotNull().alias("casou_atual"),
    )


def invalid_rules() -> list[tuple[Column, str]]:
    """The rules that a resolved row can fail, in the order in which they are tried."""
    return [
        (F.col("data_movimento").isNull(), REASON_DATE),
        (F.col("tipo_decisao").isNull(), REASON_TYPE),
        (F.col("classe").isNull(), REASON_CLASS),
        (F.col("camara_nova").isNotNull() & ~F.col("casou_atual"), REASON_CHAMBER),
    ]


def invalid_reason() -> Column:
    """First failing rule of a resolved row, or null when the row is valid."""
    return tag_invalid(invalid_rules())


# --- models -------------------------------------------------------------------------


def dedup_decisions(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One raw record per trimmed ``_id``: id_documento plus the 11 extract columns.

    The survivor is the first row ordered by the 11 columns (code point order,
    nulls last), so exact repeats and padded copies collapse deterministically.
    ``carry`` columns come with it.
    """
    keyed = raw.select(*carry, trim_spaces(F.col("_id")).alias("id_documento"), *EXTRACT_COLUMNS)
    return dedup_first(keyed, "id_documento", EXTRACT_COLUMNS)


def resolved_decisions(
    raw: DataFrame,
    chambers: DataFrame,
    *,
    dedup: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Deduplicated (optionally), cleaned, resolved and tagged rows, with the helper
    columns camara_nova and casou_atual still present. ``carry`` columns pass
    through (only without dedup)."""
    base = dedup_decisions(raw).drop("id_documento") if dedup else raw.select(*carry, *EXTRACT_COLUMNS)
    resolved = resolve_chambers(clean_decisions(base, carry if not dedup else ()), chambers)
    return resolved.withColumn("motivo_invalido", invalid_reason())


def treat_decisions(raw: DataFrame, chambers: DataFrame) -> DataFrame:
    """The treated table: one row per distinct trimmed id, valid or not."""
    return resolved_decisions(raw, chambers).select(*TREATED_COLUMNS)


def quarantine_decisions(treated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver_decisoes, silver_decisoes_quarentena)."""
    return split_quarantine(treated, "motivo_invalido")


def build_gold(valid: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Consumption table: month and single-judge flag; cod_doc and orgao_original dropped.
    ``carry`` columns pass through."""
    return valid.select(
        *carry,
        "id_documento",
        "processo_cnj",
        "data_movimento",
        month_key(F.col("data_movimento")).alias("mes"),
        "orgao_julgador",
        "area",
        "veio_de_nome_antigo",
        "classe",
        "grupo_classe",
        "tipo_decisao",
        indicator(F.col("tipo_decisao") == "MONOCRATICA").cast("int").alias("flag_monocratica"),
        "cod_relator",
    )


def gold_from_raw(raw: DataFrame, chambers: DataFrame) -> DataFrame:
    valid, _ = quarantine_decisions(treat_decisions(raw, chambers))
    return build_gold(valid)


def faults(raw: DataFrame, chambers: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every failed rule of every decision: ``id_documento, motivo, coluna, valor`` and ``carry``.

    ``coluna`` is the export column at fault and ``valor`` its text as delivered. A decision
    has a row for each rule that it fails, not only for the one that gives the reason.
    """
    at_fault = {REASON_DATE: "DtHrMov", REASON_TYPE: "DescrTipDoc", REASON_CLASS: "Classe", REASON_CHAMBER: "NomeOrgJulg"}
    texts = F.struct(*[F.col(name).alias(reason) for reason, name in at_fault.items()]).alias("__texts")
    survivors = dedup_decisions(raw, carry).select(*carry, texts, *EXTRACT_COLUMNS)
    # Only whether the current name is known matters here, so repeated names must not repeat decisions.
    known = chambers.select("camara", "area", F.lit(None).cast("string").alias("nome_antigo")).dropDuplicates(["camara"])
    resolved = resolve_chambers(clean_decisions(survivors, (*carry, "__texts")), known)
    found = F.array(*[
        F.when(failed, F.struct(F.lit(reason).alias("motivo"), F.lit(at_fault[reason]).alias("coluna"), F.col("__texts")[reason].alias("valor")))
        for failed, reason in invalid_rules()
    ])
    return resolved.select("id_documento", F.explode(F.array_compact(found)).alias("__fault"), *carry).select("id_documento", "__fault.*", *carry)


def crosswalk_impact(raw: DataFrame, earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Decisions that get another chamber, area or reason under ``current`` than under ``earlier`` chambers.

    The outcome depends only on the body's name and on whether another rule fails first, so
    decisions are counted by those before the lookups: one deduplicated scan serves both
    crosswalks. If a name repeats in a crosswalk, earlier rows pair with all later ones.
    """
    rules = invalid_rules()[:-1]
    counted = cut_lineage(
        clean_decisions(dedup_decisions(raw).drop("id_documento"))
        .groupBy("orgao_original", "camara_nova", tag_invalid(rules).alias("__reason"))
        .agg(F.count(F.lit(1)).alias("decisoes"))
    )
    reason = F.coalesce("__reason", tag_invalid(invalid_rules()[-1:]))
    outcome = F.struct(F.col("orgao_julgador").alias("orgao"), "area", reason.alias("motivo"))
    keys = ("orgao_original", "__reason", "decisoes")
    both = resolve_chambers(counted, earlier).select(*keys, outcome.alias("before"), F.lit(None).alias("after")).union(
        resolve_chambers(counted, current).select(*keys, F.lit(None), outcome)
    )
    sides = both.groupBy(*keys).agg(*[F.array_sort(F.collect_set(side)).alias(side) for side in ("before", "after")])
    pairs = sides.where("before <> after").withColumn("before", F.explode("before")).withColumn("after", F.explode("after"))
    return pairs.select(
        "orgao_original",
        *[F.col(side)[name].alias(f"{name}_{suffix}") for side, suffix in (("before", "antes"), ("after", "depois")) for name in ("orgao", "area", "motivo")],
        "decisoes",
    )


def rename_edges(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of chamber renames across every delivery: former name ->
    current name, both normalised like the chamber dimension; null ends skipped."""
    flat = flatten_deliveries(deliveries)
    current = normalize_text(F.col("camara_atual"), collapse=False)
    former = normalize_text(F.col("nome_antigo"), collapse=False)
    edges = flat.select(former.alias("src"), current.alias("dst"))
    nodes = flat.select(F.explode(F.array(current, former)).alias("nome"))
    return nodes, edges


def crosswalk_key_repeats(chambers: DataFrame) -> DataFrame:
    """(coluna, valor, ocorrencias) for lookup keys of the dimension seen more than
    once. A repeated current or former name would multiply the decisions that
    match it, so the layered build reports these before treating decisions."""
    parts = [
        unique(chambers, key).select(F.lit(key).alias("coluna"), "valor", "ocorrencias")
        for key in ("camara", "nome_antigo")
    ]
    return parts[0].unionByName(parts[1])
