"""Resumable multi-stage job pipelines."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from cohortwise.sources import files, versions

log = logging.getLogger(__name__)

Report = dict[str, Any]


class StageRunner:
    """Run jobs as stages that write to subfolders of ``folder``, skipping those completed by an earlier run.

    A completion record is written once a stage's job returns. The stage is skipped only if that record still
    matches its settings, inputs and output, so changed input or a rerun upstream stage triggers a rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.reports: Report = {}

    def run(
        self,
        name: str,
        job: Callable[..., Report],
        inputs: Mapping[str, str],
        **settings: Any,
    ) -> str:
        """Run ``job`` with the named input paths and settings unless it is up to date, and return its output path."""
        output = f"{self._folder}/{name}"
        record_path = f"{self._folder}/_receipts/{name}"
        input_state = {
            "settings": settings,
            "inputs": {
                input_name: self.state(path) for input_name, path in inputs.items()
            },
        }

        def compute_signature() -> str:
            return json.dumps(
                {**input_state, "output": self.state(output)}, sort_keys=True
            )

        completion_record = (
            versions.read_document(self._spark, record_path)
            if versions.get_current_version(self._spark, record_path)
            else {}
        )
        is_up_to_date = completion_record.get("signature") == compute_signature()
        if not is_up_to_date:
            report = job(self._spark, **inputs, output=output, **settings)
            completion_record = {"signature": compute_signature(), "report": report}
            versions.write_document(self._spark, record_path, completion_record)
        self.reports[name] = {**completion_record["report"], "reused": is_up_to_date}
        log.info("Stage %s is %s.", name, "reused" if is_up_to_date else "done")
        return output

    def state(self, path: str) -> str | None:
        """Return a fingerprint that changes whenever the table at ``path`` does, or None if the table does not exist."""
        resolved_path = versions.resolve_path(self._spark, path)
        return resolved_path and files.fingerprint(self._spark, resolved_path)


def reported(job: str, **fields: Any) -> Report:
    """Log the given fields and return them as the job's report."""
    log.info("%s: %s", job, json.dumps(fields, ensure_ascii=False, default=str))
    return fields
