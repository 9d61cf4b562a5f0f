"""Publishing one GeoJSON document so that readers never see a partial file.

Features are written in parallel as text parts, one feature per line; one task then
streams the parts, in order, into a staging file beside the target and renames it over
the target in one step. The document keeps one feature per line, so it can be read
back in parallel as lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.operators.geojson import COLLECTION_HEAD, COLLECTION_TAIL
from parkflow.schemas import FEATURE_SCHEMA
from parkflow.session import remove_folder, storage


def _resolver():
    """A function from a path to its pyarrow file system and the path there, for use in tasks."""
    def resolve(path):
        from pyarrow import fs as pafs
        if path.startswith("file:"):
            return pafs.LocalFileSystem(), path[len("file:"):]
        return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return resolve


def _assemble(parts_dir: str, target: str, head: str = COLLECTION_HEAD, tail: str = COLLECTION_TAIL):
    """Stream the part files into a staging file next to ``target``, then rename it.

    The returned function runs in one task and imports nothing from this package, so
    executors need only pyarrow and pandas.
    """
    resolve = _resolver()

    def run(batches):
        import uuid as _uuid

        import pandas as _pd
        from pyarrow import fs as pafs

        filesystem, parts_path = resolve(parts_dir)
        _, target_path = resolve(target)
        infos = filesystem.get_file_info(pafs.FileSelector(parts_path))
        parts = sorted(i.path for i in infos if i.is_file and i.base_name.startswith("part-"))
        staging = f"{target_path}.staging-{_uuid.uuid4().hex}"
        n = 0
        with filesystem.open_output_stream(staging) as out:
            out.write(head.encode())
            for part in parts:
                with filesystem.open_input_stream(part) as src:
                    pending = b""
                    while True:
                        chunk = src.read(1 << 20)
                        if not chunk:
                            break
                        lines = (pending + chunk).split(b"\n")
                        pending = lines.pop()
                        for line in lines:
                            if line:
                                out.write((b"\n" if n == 0 else b"\n,") + line)
                                n += 1
                    if pending:
                        out.write((b"\n" if n == 0 else b"\n,") + pending)
                        n += 1
            out.write(b"\n" + tail.encode())
        filesystem.move(staging, target_path)
        for _ in batches:
            pass
        yield _pd.DataFrame({"n_features": [n]})
    return run


def publish_geojson(features: DataFrame, path: str, feature: str = "feature") -> int:
    """Replace the document at ``path`` with a FeatureCollection of ``feature`` texts.

    Returns the number of features published. The parts folder is created by this call
    and removed after the assembling job succeeded, so a retried task still finds every
    part; readers opening ``path`` see the old or the new document.
    """
    spark = features.sparkSession
    path = storage(spark, path)[1].toString()
    parts = f"{path}.parts-{uuid.uuid4().hex}"
    features.select(F.col(feature).alias("value")).sortWithinPartitions("value").write.text(parts)
    result = (spark.range(1).coalesce(1)
              .mapInPandas(_assemble(parts, path), "n_features long").first())
    remove_folder(spark, parts)
    return int(result["n_features"])


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """Features of a published document, parsed line by line in parallel."""
    lines = spark.read.text(path)
    text = F.regexp_replace(F.col("value"), r"^,", "")
    return (lines.where(text.startswith('{"type":"Feature"'))
            .select(F.from_json(text, FEATURE_SCHEMA).alias("f")).select("f.*"))


def _write_each(root: str):
    """Write every document beside its place first and then rename it."""
    resolve = _resolver()

    def run(batches):
        import uuid as _uuid

        import pandas as _pd
        filesystem, folder = resolve(root)
        made, n = set(), 0
        for batch in batches:
            for path, document in zip(batch["path"], batch["document"]):
                target = f"{folder}/{path}"
                parent = target.rpartition("/")[0]
                if parent not in made:
                    filesystem.create_dir(parent)
                    made.add(parent)
                staging = f"{target}.staging-{_uuid.uuid4().hex}"
                with filesystem.open_output_stream(staging) as out:
                    out.write(document.encode())
                filesystem.move(staging, target)
                n += 1
        yield _pd.DataFrame({"n": [n]})
    return run


def publish_documents(documents: DataFrame, root: str) -> int:
    """Replace the file at ``root/path`` with ``document`` for every row; returns how many there are.

    Tasks write in parallel. Readers see a file's old or new document, and a task that runs again
    writes the same once more. Files that no row names stay as they are.
    """
    root = storage(documents.sparkSession, root)[1].toString()
    written = documents.select("path", "document").mapInPandas(_write_each(root), "n long")
    return written.agg({"n": "sum"}).first()[0] or 0
