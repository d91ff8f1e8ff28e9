"""Directory and JSON file utilities for any file system Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import Any

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Sidecar files that jobs write to a table directory. Spark ignores names starting with "_" or ".".
REPORT_FILE = "_report.json"
PREPARATION_FILE = "_preparation.json"
_STAGING_PREFIX = ".draft-"


class Location:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made_here = False

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._new_path(self._path, pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_json(self) -> Any:
        stream = self._documents().open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write JSON to a staging file, then rename it so readers never see a partial write."""
        staging_path = self._new_path(
            self._path.getParent(), f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        )
        stream = self._documents().create(staging_path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()
        try:
            renamed = self._documents().rename(staging_path, self._path)
        except Py4JJavaError:
            renamed = False
        if not renamed:
            self._rename_over(staging_path)

    def _documents(self) -> Any:
        """Return the file system without local checksums, which cannot be renamed atomically."""
        gateway = self._spark.sparkContext._gateway
        has_checksums = is_instance_of(
            gateway, self._files, "org.apache.hadoop.fs.LocalFileSystem"
        )
        return self._files.getRawFileSystem() if has_checksums else self._files

    def _rename_over(self, staging_path: Any) -> None:
        """Rename with overwrite, for stores like HDFS where a plain rename cannot replace files."""
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(staging_path, self._path, options)

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._made_here = self._files.mkdirs(self._path)

    def remove_if_made_here(self) -> None:
        """Delete the directory only if this instance created it."""
        if self._made_here:
            self._files.delete(self._path, True)
            self._made_here = False


def require_disjoint_paths(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str | None]
) -> None:
    """Raise if an output path equals, contains or is nested under an input or another output."""
    used_paths = [
        (path, Location(spark, path).uri.rstrip("/") + "/") for path in inputs
    ]
    for output in filter(None, outputs):
        output_uri = Location(spark, output).uri.rstrip("/") + "/"
        for path, used_uri in used_paths:
            if used_uri.startswith(output_uri) or output_uri.startswith(used_uri):
                raise ValueError(f"the output {output} overlaps {path}")
        used_paths.append((output, output_uri))


def require_safe_to_overwrite(spark: SparkSession, output: str) -> None:
    """Raise unless the path is absent, an empty directory, or complete or partial Spark output."""
    location = Location(spark, output)
    if not location.exists() or location.find("{_SUCCESS,_temporary,__magic*}"):
        return
    output_prefixes = (
        "part-",
        ".part-",
        _STAGING_PREFIX,
        REPORT_FILE,
        PREPARATION_FILE,
    )
    if location.is_file() or not all(
        name.startswith(output_prefixes) for name in location.find("*")
    ):
        raise FileExistsError(
            f"{output} is not the output of an earlier run, so it is left alone"
        )
