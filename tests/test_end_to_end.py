"""The whole pipeline over the landed tables."""

import os
import shutil

from studyflow.plans import catalog


def test_run_quality_and_overlap_agree_with_totals(spark, data_root):
    folder = f"{data_root}/sf0.01"
    quality = catalog.run_quality(spark, folder).collect()
    summary = {(r.kind, r.name): r["count"] for r in catalog.validate_staged(spark, folder).collect()}
    assert sum(r.accepted for r in quality) == summary[("total", "valid")]
    assert sum(r.rejected for r in quality) == summary[("total", "rejected")]
    assert sum(r.issues for r in quality) == sum(c for (k, _), c in summary.items() if k == "issue")
    assert all(r.staged == r.accepted + r.rejected for r in quality)
    overlap = catalog.source_overlap(spark, folder).collect()
    assert sum(r.studies for r in overlap) == catalog.process_staged(spark, folder).count()


def test_new_requests_reach_every_job(spark, data_root, scratch):
    """Jobs called again after more requests have landed give what a fresh folder gives."""
    both = {}
    for name in ("grown", "fresh"):
        shutil.copytree(f"{data_root}/sf0.001", f"{scratch}/{name}", copy_function=shutil.copyfile)
        os.chmod(f"{scratch}/{name}", 0o755)
    requests = spark.read.parquet(f"{data_root}/sf0.001/ingest_requests.parquet")
    os.remove(f"{scratch}/grown/ingest_requests.parquet")
    requests.where("request_id % 2 = 0").write.parquet(f"{scratch}/grown/ingest_requests.parquet")
    early = catalog.process_staged(spark, f"{scratch}/grown").count()
    requests.where("request_id % 2 = 1").write.mode("append").parquet(f"{scratch}/grown/ingest_requests.parquet")
    for name in ("grown", "fresh"):
        jobs = (catalog.process_staged, catalog.process_runs_in_order, catalog.report_type_phase, catalog.report_geography)
        both[name] = [sorted(map(str, job(spark, f"{scratch}/{name}").collect())) for job in jobs]
        both[name].append(catalog.stream_ingest_requests(spark, f"{scratch}/{name}").count())
    assert both["grown"] == both["fresh"] and early < len(both["fresh"][0])
