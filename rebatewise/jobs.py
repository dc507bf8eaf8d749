"""The runnable jobs: every public function of (spark, tables_dir, ...) in the job modules, by its name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rebatewise.plans import catalog, history, ingest, label_quality, maintained, models, ocr, productivity, products, purchases
from rebatewise.plans import rebates, refresh, reviews, timeline, workload
from rebatewise.streaming import jobs as streaming

MODULES = (
    catalog, history, ingest, label_quality, maintained, models, ocr, productivity, products, purchases, rebates, refresh, reviews,
    timeline, workload, streaming,
)


def _is_job(module, name: str, member) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module.__name__ or name.startswith(("_", "run_", "start_")):
        return False
    required = [p for p in inspect.signature(member).parameters.values() if p.default is p.empty]
    return [p.name for p in required] == ["spark", "tables_dir"] and "DataFrame" in str(inspect.signature(member).return_annotation)


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member for module in MODULES for name, member in vars(module).items() if _is_job(module, name, member)
}
