"""Daily change extracts: a consistent parent-child subset of declarations.

One selection of header keys (:func:`change_window_keys`) drives all eight
extracts, so every extracted child has its header in the header extract.
The selection has no upper date bound and two of its branches (unassessed and
cancelled declarations) have no age limit, so it cannot prune by date; it is
a single filter over the header table.  The children are cut with left semi
joins on ``instanceid``.  The key set grows with the data, so no broadcast is
forced: adaptive execution turns the semi join into a broadcast only when the
measured key set is small.
"""

from __future__ import annotations

import datetime as dt
from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from douanier.functions.formats import flag_label
from douanier.functions.text import clean_text, whitelist_chars
from douanier.session import run_date
from douanier.sources.sinks import publish, run_version, switch_tables, write_version
from douanier.sources.tables import Tables

# Look-back of the change window, in days.
CHANGE_WINDOW_DAYS = 7

# Published allow-list of declaration header columns, in output order.
HEADER_COLUMNS = """
instanceid rls_cuo_cod rls_cuo_nam rls_ref rls_inf rls_dat rls_tim prv_dty pty_wde pty_frm_nbr
pty_frm_tot pty_nbr_ldl pty_nbr_itm pty_nbr_pck pty_plc pty_cde ide_cuo_cod ide_cuo_nam ide_typ_sad
ide_typ_prc ide_typ_typ ide_typ_trs ide_man ide_bar ide_reg_ser ide_reg_nbr ide_reg_dat ide_ast_ser
ide_ast_nbr ide_ast_dat ide_rcp_ser ide_rcp_nbr ide_rcp_dat ide_rcp_typ ide_rcp_cuo ide_pst_nbr
ide_pst_dat ide_pst_tmp_pre ide_pst_tmp_ty1 ide_pst_tmp_ty2 cmp_exp_cod cmp_exp_nam cmp_con_cod
cmp_con_nam cmp_fis_cod cmp_fis_nam dec_flg dec_cod dec_nam dec_ref_yer dec_ref_nbr dec_rep
gen_cty_flt gen_cty_trd gen_cty_ept_cod gen_cty_ept_nam gen_cty_ept_crg gen_cty_des_cod
gen_cty_des_nam gen_cty_des_crg gen_cty_org gen_vdt gen_cap gen_fre tpt_mot_dpa_nam tpt_mot_dpa_cty
tpt_mot_brd_nam tpt_mot_brd_cty tpt_mot_brd_cod tpt_mot_inl tpt_ctf tpt_tod_cod tpt_tod_plc
tpt_tod_sit tpt_cuo_cod tpt_cuo_nam tpt_lop_cod tpt_lop_nam tpt_lop_cty tpt_loc tpt_t1 fin_tra_na1
fin_tra_na2 fin_bnk_cod fin_bnk_nam fin_bnk_bra fin_bnk_fre fin_top_cod fin_top_nam fin_acc fin_pin
fin_mpn fin_amt_mnl fin_amt_fee fin_amt_dty fin_amt_tbp fin_gty_nam fin_gty_amt fin_gty_dat
fin_gty_cty_cod fin_gty_cty_nam vgs_wrk vgs_wgt_grs vgs_cst vgs_cif vgs_tot_nmu vgs_tot_fcx
vgs_tot_grs vgs_inv_amt_nmu vgs_inv_amt_fcx vgs_inv_cur_cod vgs_inv_cur_nam vgs_inv_cur_rat
vgs_inv_cur_ref vgs_efr_amt_nmu vgs_efr_amt_fcx vgs_efr_cur_cod vgs_efr_cur_nam vgs_efr_cur_rat
vgs_efr_cur_ref vgs_ifr_amt_nmu vgs_ifr_amt_fcx vgs_ifr_cur_cod vgs_ifr_cur_nam vgs_ifr_cur_rat
vgs_ifr_cur_ref vgs_ins_amt_nmu vgs_ins_amt_fcx vgs_ins_cur_cod vgs_ins_cur_nam vgs_ins_cur_rat
vgs_ins_cur_ref vgs_otc_amt_nmu vgs_otc_amt_fcx vgs_otc_cur_cod vgs_otc_cur_nam vgs_otc_cur_rat
vgs_otc_cur_ref vgs_ded_amt_nmu vgs_ded_amt_fcx vgs_ded_cur_cod vgs_ded_cur_nam vgs_ded_cur_rat
vgs_ded_cur_ref whs_cod whs_tim trs_rsp_cod trs_rsp_nam trs_rsp_rep trs_sgt_plc trs_sgt_dat
trs_des_cuo trs_des_cod trs_des_cty trs_sls_nbr trs_sls_ide trs_ctl trs_lim trs_cof ast_ryr ast_ayr
ast_tot ast_amt ast_stn ast_std ast_sts rlo_nbr exa_sec exa_exa exa_cex exa_wgt lst_rcp_amt
lst_rcp_ser lst_rcp_nbr lst_rcp_dat lst_rcp_typ lst_rcp_cuo doc_ref_dat doc_ref_nbr pty_fac pty_sts
""".split()

# Published allow-list of declaration item columns, in output order.
ITEM_COLUMNS = """
instanceid key_itm_nbr pck_nbr pck_mrk1 pck_mrk2 pck_typ_cod pck_typ_nam tar_hsc_nb1 tar_hsc_nb2
tar_hsc_nb3 tar_hsc_nb4 tar_hsc_nb5 tar_hsc_tsc_dat tar_hsc_tsc_sta tar_prf tar_prc_ext tar_prc_nat
tar_quo tar_pri tar_vmt tar_vdt tar_att tar_aic gds_org_cty gds_org_crg gds_ctn_ct1 gds_ctn_ct2
gds_ctn_ct3 gds_ctn_ct4 gds_dsc gds_ds3 lnk_tpt lnk_tpt_sln lnk_prv_doc lnk_prv_whs lic_cod
lic_amt_val lic_amt_qty txt_fre txt_rsv tax_amt tax_gty tax_mop tax_ctr tax_dty vit_wgt_grs
vit_wgt_net vit_cst vit_cif vit_adj vit_stv vit_alp vit_inv_amt_nmu vit_inv_amt_fcx vit_inv_cur_cod
vit_inv_cur_nam vit_inv_cur_rat vit_inv_cur_ref vit_efr_amt_nmu vit_efr_amt_fcx vit_efr_cur_cod
vit_efr_cur_nam vit_efr_cur_rat vit_efr_cur_ref vit_ifr_amt_nmu vit_ifr_amt_fcx vit_ifr_cur_cod
vit_ifr_cur_nam vit_ifr_cur_rat vit_ifr_cur_ref vit_ins_amt_nmu vit_ins_amt_fcx vit_ins_cur_cod
vit_ins_cur_nam vit_ins_cur_rat vit_ins_cur_ref vit_otc_amt_nmu vit_otc_amt_fcx vit_otc_cur_cod
vit_otc_cur_nam vit_otc_cur_rat vit_otc_cur_ref vit_ded_amt_nmu vit_ded_amt_fcx vit_ded_cur_cod
vit_ded_cur_nam vit_ded_cur_rat vit_ded_cur_ref vit_mkt_rat vit_mkt_cur vit_mkt_amt vit_mkt_bse_dsc
vit_mkt_bse_amt blk_vin blk_srp blk_fob quo_id quo_itm_nbr doc_ref_dat doc_ref_nbr wri_sup_cod
wri_sup_nam wri_sup_qty wri_prg lnk_ben_cod
""".split()

# Free-text item columns published after cleaning.
ITEM_TEXT_COLUMNS = ["pck_mrk1", "pck_mrk2", "gds_dsc", "gds_ds3", "txt_fre"]

UNIT_COLUMNS = ["instanceid", "key_itm_nbr", "key_sup_rnk", "tar_sup_cod", "tar_sup_nam",
                "tar_sup_qty"]

ITEM_BLOCK_COLUMNS = ["instance_id", "dec_ref_yer", "ide_cuo_cod", "dec_cod", "dec_ref_nbr",
                      "key_itm_nbr", "col_adm", "cri_cod", "cri_typ"]


def change_window(as_of: dt.date, days: int = CHANGE_WINDOW_DAYS):
    """Predicate of the change window on header columns.

    Any of: amended (else assessed) on or after ``as_of - days``; paid on or
    after that day; registered but not assessed; cancelled.  An old amendment
    date hides a recent assessment date (``coalesce``, not ``greatest``).
    Comparisons with NULL are false; there is no upper bound.
    """
    p = F.date_sub(F.lit(as_of), days)
    return ((F.coalesce(F.col("ide_pst_dat"), F.col("ide_ast_dat")) >= p)
            | (F.col("ide_rcp_dat") >= p)
            | (F.col("ide_ast_dat").isNull() & F.col("ide_reg_dat").isNotNull())
            | (F.col("pty_sts") == F.lit("Cancelled")))


def change_window_keys(headers: DataFrame, as_of: dt.date,
                       days: int = CHANGE_WINDOW_DAYS) -> DataFrame:
    """Identifiers of declarations changed recently or still open."""
    return headers.filter(F.coalesce(change_window(as_of, days), F.lit(False))) \
        .select("instanceid")


def run_change_window_keys(spark: SparkSession, root: str) -> DataFrame:
    return change_window_keys(Tables(spark, root)["sad_general_segment"], run_date(spark))


def _selected(child: DataFrame, keys: DataFrame, child_key: str = "instanceid") -> DataFrame:
    k = keys.select(F.col("instanceid").alias("_sel_id"))
    return child.join(k, child[child_key] == k["_sel_id"], "left_semi")


def _allowed(df: DataFrame, allow: list[str]) -> list[str]:
    present = set(df.columns)
    return [c for c in allow if c in present]


def extract_headers(headers: DataFrame, as_of: dt.date) -> DataFrame:
    """Headers in the change window with the published columns; vessel name
    whitelisted and container flag as ``O``/``N``."""
    cols = []
    for c in _allowed(headers, HEADER_COLUMNS):
        if c == "tpt_mot_dpa_nam":
            cols.append(whitelist_chars(F.col(c)).alias(c))
        elif c == "tpt_ctf":
            cols.append(flag_label(F.col(c), "O", "N").alias(c))
        else:
            cols.append(F.col(c))
    return headers.filter(change_window(as_of)).select(*cols)


def extract_items(items: DataFrame, keys: DataFrame) -> DataFrame:
    """Items of selected headers; five free-text columns cleaned.

    The semi join runs first so only extracted rows pay for the NFKC step.
    """
    cols = [clean_text(F.col(c)).alias(c) if c in ITEM_TEXT_COLUMNS else F.col(c)
            for c in _allowed(items, ITEM_COLUMNS)]
    return _selected(items, keys).select(*cols)


def extract_all_columns(child: DataFrame, keys: DataFrame, key: str = "instanceid") -> DataFrame:
    """Rows of a child table whose header is selected, all columns, copies kept."""
    return _selected(child, keys, key)


def extract_units(units: DataFrame, keys: DataFrame) -> DataFrame:
    return _selected(units, keys).select(*UNIT_COLUMNS)


def extract_item_blocks(blocks: DataFrame, keys: DataFrame) -> DataFrame:
    return _selected(blocks, keys, "instance_id").select(*ITEM_BLOCK_COLUMNS)


def selection_keys(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """The run's persisted key selection when the caller supplies one
    (``change_window_keys``), else the selection computed from headers."""
    if "change_window_keys" in tables:
        return tables["change_window_keys"]
    return change_window_keys(tables["sad_general_segment"], as_of)


def extract_headers_job(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    return extract_headers(tables["sad_general_segment"], as_of)


def extract_items_job(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    return extract_items(tables["sad_item"], selection_keys(tables, as_of))


def extract_taxes_job(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    return extract_all_columns(tables["sad_tax"], selection_keys(tables, as_of))


def extract_units_job(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    return extract_units(tables["sad_supplementary_unit"], selection_keys(tables, as_of))


def extract_containers_job(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    return extract_all_columns(tables["sad_containers"], selection_keys(tables, as_of))


def extract_container_lines_job(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    return extract_all_columns(tables["sad_containers_line"], selection_keys(tables, as_of))


def extract_reliefs_job(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    return extract_all_columns(tables["sad_relief"], selection_keys(tables, as_of))


def extract_item_blocks_job(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    return extract_item_blocks(tables["sad_itm_blk"], selection_keys(tables, as_of))


# Output table of each extract, in publication order.
EXTRACT_TABLES = {
    "sad_general_segment": extract_headers_job,
    "sad_item": extract_items_job,
    "sad_tax": extract_taxes_job,
    "sad_containers": extract_containers_job,
    "sad_containers_line": extract_container_lines_job,
    "sad_relief": extract_reliefs_job,
    "sad_supplementary_unit": extract_units_job,
    "sad_item_blk": extract_item_blocks_job,
}


def publish_extract(tables: Mapping[str, DataFrame], table: str, as_of: dt.date) -> DataFrame:
    """Build extract ``table`` for ``as_of`` and replace it in the
    publication dataset; returns the published rows."""
    return publish(EXTRACT_TABLES[table](tables, as_of), table, as_of)


def run_extract_headers(spark: SparkSession, root: str) -> DataFrame:
    return publish_extract(Tables(spark, root), "sad_general_segment", run_date(spark))


def run_extract_items(spark: SparkSession, root: str) -> DataFrame:
    return publish_extract(Tables(spark, root), "sad_item", run_date(spark))


def run_extract_taxes(spark: SparkSession, root: str) -> DataFrame:
    return publish_extract(Tables(spark, root), "sad_tax", run_date(spark))


def run_extract_units(spark: SparkSession, root: str) -> DataFrame:
    return publish_extract(Tables(spark, root), "sad_supplementary_unit", run_date(spark))


def extract_change_set(tables: Mapping[str, DataFrame], as_of: dt.date, target: str,
                       version: str | None = None) -> DataFrame:
    """Write the eight extracts and switch readers to all of them at once.

    The header extract is written first and its identifiers select the rows
    of the seven child tables, so every extracted child has its header.  A
    stop before the switch leaves the previous eight tables in place.
    Returns one row per extract: the output table and its row count.
    """
    spark = tables["sad_general_segment"].sparkSession
    version = version or run_version(as_of)
    paths, counts = {}, []
    for table, job in EXTRACT_TABLES.items():
        paths[table] = write_version(job(tables, as_of), target, table, version)
        written = spark.read.parquet(paths[table])
        if table == "sad_general_segment":
            tables = ChainMap({"change_window_keys": written.select("instanceid")}, tables)
        counts.append((table, written.count()))
    switch_tables(spark, target, paths)
    return spark.createDataFrame(counts, "table string, rows bigint")


CHANGE_WINDOW_SQL = """
SELECT instanceid FROM sad_general_segment
WHERE COALESCE(ide_pst_dat, ide_ast_dat) >= {as_of} - INTERVAL 7 DAY
   OR ide_rcp_dat >= {as_of} - INTERVAL 7 DAY
   OR (ide_ast_dat IS NULL AND ide_reg_dat IS NOT NULL)
   OR pty_sts = 'Cancelled'
"""

EXTRACT_TAXES_SQL = """
SELECT t.* FROM sad_tax t WHERE t.instanceid IN (""" + CHANGE_WINDOW_SQL + ")"

EXTRACT_UNITS_SQL = """
SELECT instanceid, key_itm_nbr, key_sup_rnk, tar_sup_cod, tar_sup_nam, tar_sup_qty
FROM sad_supplementary_unit WHERE instanceid IN (""" + CHANGE_WINDOW_SQL + ")"

EXTRACT_HEADERS_SQL = """
SELECT instanceid, pty_nbr_itm, ide_cuo_cod, ide_cuo_nam, ide_typ_sad, ide_typ_prc, ide_reg_ser,
  ide_reg_nbr, ide_reg_dat, ide_ast_ser, ide_ast_nbr, ide_ast_dat, ide_rcp_ser, ide_rcp_nbr,
  ide_rcp_dat, ide_pst_dat, cmp_exp_nam, cmp_con_cod, cmp_con_nam, dec_cod, dec_nam, dec_ref_yer,
  dec_ref_nbr, gen_cty_org,
  regexp_replace(tpt_mot_dpa_nam, '[^0-\\x5CxéàâäèêëïîôöùüçÉÀÂÄÈÊËÏÎÔÖÙÜÇ]', ' ', 'g') AS tpt_mot_dpa_nam,
  CASE WHEN tpt_ctf THEN 'O' ELSE 'N' END AS tpt_ctf, vgs_cif, ast_ayr, ast_tot, pty_sts
FROM sad_general_segment WHERE instanceid IN (""" + CHANGE_WINDOW_SQL + ")"
