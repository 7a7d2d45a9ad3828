"""Point-in-time snapshots of the versioned code lists.

One function driven by a spec: each publication table is its source code
list cut by a validity rule and projected to its published columns.  Source
and output tables share a name.  Overlapping versions and repeated rows all
survive; codes are never de-duplicated (the consumers see every version in
force).  Each snapshot is one filtered scan: the predicates and the column
list reach the Parquet reader.

Rules:

* ``strict``: in force on the run date with both ends inclusive and a NULL
  start dropped, and not removed (``flg_rem`` false; NULL drops).
* ``open_ended``: versions without an end date that are not removed; the
  start is ignored.
* ``live_criteria``: risk-selection criteria with no end date; flags
  published as ``O``/``N``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from douanier.functions.formats import flag_label
from douanier.operators.validity import in_force, not_removed
from douanier.session import run_date
from douanier.sources.sinks import publish
from douanier.sources.tables import Tables


@dataclass(frozen=True)
class SnapshotSpec:
    """A published code list: its table, rule and output columns."""

    table: str
    columns: tuple[str, ...]
    rule: str = "strict"
    removed_as_text: bool = False
    no_placeholder: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()


def _spec(table: str, columns: str, **kw) -> SnapshotSpec:
    return SnapshotSpec(table, tuple(columns.split()), **kw)


# Every snapshot job: its name, source/output table, and published columns.
SNAPSHOTS: dict[str, SnapshotSpec] = {
    "snapshot_additional_codes": _spec("cana_tab", "cod can_nam can_dsc"),
    "snapshot_document_types": _spec("unatdtab", "atd_cod atd_dsc atd_dsc2 atd_dsc3"),
    "snapshot_carriers": _spec(
        "uncartab", "car_cod car_nam car_adr car_ad2 car_ad3 car_ad4 car_tel car_fax car_tlx cmp_cod"),
    "snapshot_procedures": _spec("uncp4tab", "cp4_cod cp4_dsc cpr_cod cpp_cod spe_tra gen_tra"),
    "snapshot_container_types": _spec("unctntab", "ctn_typ ctn_dsc"),
    "snapshot_countries": _spec("unctytab", "cty_cod cty_dsc"),
    "snapshot_indicators": _spec("unindtab", "ind_cod ind_dsc"),
    "snapshot_locations": _spec("unloctab", "loc_cod loc_dsc"),
    "snapshot_declaration_models": _spec("unmodtab", "mod_cod cp1_cod mod_dsc mod_flw"),
    "snapshot_package_types": _spec("unpkgtab", "pkg_cod pkg_dsc pkg_blk"),
    "snapshot_preferences": _spec("unprftab", "prf_cod prf_dsc"),
    "snapshot_tax_rates": _spec("unrtxtab", "rtx_cod rtx_dsc rtx_rat"),
    "snapshot_sheds": _spec(
        "unshdtab", "shd_cod shd_nam shd_nam2 shd_nam3 shd_adr shd_ad2 shd_ad3 shd_ad4 shd_tel "
                    "shd_fax shd_tlx shd_pub"),
    "snapshot_delivery_terms": _spec("untodtab", "tod_cod tod_dsc"),
    "snapshot_payment_terms": _spec("untoptab", "top_cod top_dsc top_dsc2 top_dsc3"),
    "snapshot_transaction_types": _spec("untr1tab", "tr1_cod tr1_dsc"),
    "snapshot_transaction_subtypes": _spec("untr2tab", "tr1_cod tr2_cod tr2_dsc"),
    "snapshot_units": _spec("unuomtab", "uom_cod uom_dsc"),
    "snapshot_hs1": _spec(
        "unhs1tab", "hs1_cod valid_from valid_to hs1_dsc hs1_txt not_cod modify_time flg_rem",
        removed_as_text=True),
    "snapshot_hs2": _spec(
        "unhs2tab", "hs2_cod valid_from valid_to hs2_dsc hs1_cod hs2_txt not_cod modify_time flg_rem",
        removed_as_text=True),
    "snapshot_hs4": _spec(
        "unhs4tab", "hs4_cod valid_from valid_to hs4_dsc hs2_cod hs3_cod modify_time flg_rem",
        removed_as_text=True),
    "snapshot_hs5": _spec(
        "unhs5tab", "hs5_cod valid_from valid_to hs5_dsc hs4_cod modify_time flg_rem",
        removed_as_text=True),
    "snapshot_hs6": _spec(
        "unhs6tab", "hs6_cod valid_from valid_to hs6_dsc hs4_cod hs5_cod modify_time flg_rem",
        removed_as_text=True),
    "snapshot_tariff_lines": _spec(
        "untartab", "hs6_cod tar_pr1 tar_pr2 tar_pr3 tar_pr4 valid_from valid_to tar_all tar_dsc "
                    "uom_cod1 uom_cod2 uom_cod3 not_cod mkt_cod rul_cod tar_t01 tar_t02 tar_t03 "
                    "tar_t04 tar_t05 tar_t06 tar_t07 tar_t08 tar_t09 tar_t10 tar_t11 tar_t12 "
                    "tar_t13 tar_t14 tar_t15",
        no_placeholder=("tar_pr1", "tar_pr2")),
    "snapshot_companies": _spec(
        "uncmptab", "cmp_cod cmp_nam cmp_adr cmp_ad2 cmp_ad3 cmp_ad4 cmp_tel cmp_fax cmp_tlx cmp_sta",
        rule="open_ended"),
    "snapshot_local_criteria": _spec(
        "sel_loc_param_tab", "instance_id cuo_cod cuo_nam cri_cod dat_beg dat_end exp_flg imp_flg "
                             "cri_doc cri_typ adm_cod",
        rule="live_criteria", flags=("exp_flg", "imp_flg")),
    "snapshot_national_criteria": _spec(
        "sel_nat_param_tab", "instance_id cri_cod dat_beg dat_end exp_flg imp_flg cri_doc cri_typ adm_cod",
        rule="live_criteria", flags=("exp_flg", "imp_flg")),
    "snapshot_regional_criteria": _spec(
        "sel_reg_param_tab", "instance_id cri_cod dat_beg dat_end exp_flg imp_flg cri_doc cri_typ adm_cod",
        rule="live_criteria", flags=("exp_flg", "imp_flg")),
}


def snapshot(df: DataFrame, spec: SnapshotSpec, as_of: dt.date | None = None) -> DataFrame:
    """Apply a snapshot spec to its source code list."""
    if spec.rule == "strict":
        if as_of is None:
            raise ValueError(f"{spec.table}: the strict rule needs an as-of date")
        cond = in_force(as_of) & not_removed()
    elif spec.rule == "open_ended":
        cond = F.col("valid_to").isNull() & not_removed()
    elif spec.rule == "live_criteria":
        cond = F.col("dat_end").isNull()
    else:
        raise ValueError(f"unknown snapshot rule {spec.rule!r}")
    for c in spec.no_placeholder:
        cond = cond & ~F.col(c).contains("*")
    cols = []
    for c in spec.columns:
        if c == "flg_rem" and spec.removed_as_text:
            cols.append(F.lit("false").alias("flg_rem"))
        elif c in spec.flags:
            cols.append(flag_label(F.col(c), "O", "N").alias(c))
        else:
            cols.append(F.col(c))
    return df.filter(cond).select(*cols)


def publish_snapshot(source: DataFrame, key: str, as_of: dt.date) -> DataFrame:
    """Snapshot ``key`` of the code list ``source`` on ``as_of`` and replace
    the table of the same name in the publication dataset."""
    spec = SNAPSHOTS[key]
    return publish(snapshot(source, spec, as_of), spec.table, as_of)


def snapshot_job(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Publish snapshot ``key`` of the code list of the same name under ``root``."""
    spec = SNAPSHOTS[key]
    return publish_snapshot(Tables(spark, root)[spec.table], key, run_date(spark))


def run_snapshot_tariff_lines(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_job(spark, root, "snapshot_tariff_lines")


SNAPSHOT_TARIFF_LINES_SQL = """
SELECT hs6_cod, tar_pr1, tar_pr2, tar_pr3, tar_pr4, valid_from, valid_to, tar_all, tar_dsc,
  uom_cod1, uom_cod2, uom_cod3, not_cod, mkt_cod, rul_cod, tar_t01, tar_t02, tar_t03, tar_t04,
  tar_t05, tar_t06, tar_t07, tar_t08, tar_t09, tar_t10, tar_t11, tar_t12, tar_t13, tar_t14, tar_t15
FROM untartab
WHERE valid_from IS NOT NULL AND CAST(valid_from AS DATE) <= {as_of}
  AND (valid_to IS NULL OR CAST(valid_to AS DATE) >= {as_of}) AND flg_rem = false
  AND NOT contains(tar_pr1, '*') AND NOT contains(tar_pr2, '*')
"""
