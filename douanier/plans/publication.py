"""The 41 publication tables and the job that builds each one.

Output tables are named as the publication dataset names them.  The eight
extracts share the run's persisted selection of header keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from douanier.plans import accounts, declarations, extracts, revenue, snapshots, tariff

Job = Callable[[Mapping[str, DataFrame], dt.date], DataFrame]


def _snapshot_job(key: str) -> Job:
    spec = snapshots.SNAPSHOTS[key]
    return lambda tables, as_of: snapshots.snapshot(tables[spec.table], spec, as_of)


def publication_jobs() -> dict[str, Job]:
    """Output table -> job, in publication order (reports, extracts,
    snapshots)."""
    jobs: dict[str, Job] = {
        "recette_mensuelle": lambda t, d: revenue.monthly_revenue(t),
        "tarif_douanier_tab": tariff.tariff_book,
        "comptes_secours": accounts.account_balances,
        "dau_secours": lambda t, d: declarations.recent_declarations(t["sad_general_segment"], d),
        "sad_chassis": lambda t, d: declarations.chassis_register(t["sad_general_segment"], t["sad_chassis"]),
    }
    jobs.update(extracts.EXTRACT_TABLES)
    for key, spec in snapshots.SNAPSHOTS.items():
        jobs[spec.table] = _snapshot_job(key)
    return jobs
