"""Session set-up and the shared folder that jobs write into.

Jobs never invent machine-local paths. Every table a job writes goes below
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), in a
fresh run folder of its own, so executors on any node can read it back and
a lost executor's work can be recomputed from durable files.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time; the session time zone is UTC so timestamps and dates do not
    shift between machines; the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own,
    which is then also installed as its checkpoint folder.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if folder:
        if not sc.getCheckpointDir():
            # The session names the folder; let checkpoint() use it as well.
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tillhouse-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job below the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/tillhouse/{label}-{stamp}-{uuid.uuid4().hex[:12]}"


def platform_root(spark: SparkSession) -> str:
    """The one folder whose tables each refresh replaces, so that registered names stay current."""
    return f"{shared_folder(spark)}/tillhouse/platform"


def run_timestamp() -> _dt.datetime:
    """One processing time for a whole run, shared by every table it writes."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def run_together(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Runs independent Spark actions (table writes, checks) as concurrent jobs.

    The jobs share the executors, so small tables no longer wait for each
    other; the call returns only when every task has finished, and the
    first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
