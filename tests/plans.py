"""Capture the physical plans of actions that a job triggers internally."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def plans_of_writes(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of this thread's file writes."""
    plans, job_description = [], uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().iterator()
    )
    while executions.hasNext():
        execution = executions.next()
        if execution.description() == job_description and "WriteFiles" in (
            plan := execution.physicalPlanDescription()
        ):
            plans.append(plan)
