"""SparkSession setup. The library's results do not depend on this configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The JVM won't JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing a call site for every column expression dominates build time for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session whose master, resources and checkpoint directory come from ``spark-submit``."""
    conf = {**SESSION_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("tillcast").config(map=conf).getOrCreate()


def local_options(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return Spark options tuned for local mode and moderately sized inputs."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        # Use the parallel GC, since throughput matters more than pause time for batch jobs.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
