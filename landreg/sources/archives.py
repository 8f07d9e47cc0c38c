"""Extracting downloaded quarterly ZIP archives inside the cluster.

Each archive is one row ``(archive_path, content)``; its file name without
``.zip`` is the period (``108S1.zip`` holds that quarter's files). Archives are
decompressed by ``mapInPandas`` tasks, one archive at a time and one member at
a time, so nothing is written to local disk and no task holds more than the
archive it works on. Decompression is the only Python step; splitting member
text into lines and everything after it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType(), False),
        T.StructField("member", T.StringType(), True),
        T.StructField("period", T.StringType(), True),
        T.StructField("n_bytes", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def zip_members(archives: DataFrame) -> DataFrame:
    """Every member of every archive as ``(archive_path, member, period, n_bytes, content)``.

    A member that can't be unpacked has no content. An archive that can't be opened
    gives one row without a member.
    """

    def _extract(batches):
        """Yield one row per archive member (directories excluded); runs on executors.

        Defined inside this function so it is shipped by value and needs
        nothing from this package on the executors.
        """
        import io
        import posixpath
        import zipfile
        import zlib

        import pandas as pd

        damage = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError)

        def members(content):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if not info.is_dir():
                            try:
                                yield info.filename, info.file_size, zf.read(info)
                            except damage:
                                yield info.filename, info.file_size, None
            except damage:
                yield None, None, None

        for batch in batches:
            for path, content in zip(batch["archive_path"], batch["content"]):
                name = posixpath.basename(str(path).replace("\\", "/"))
                period = name[:-4] if name.lower().endswith(".zip") else name
                for member, n_bytes, data in members(bytes(content or b"")):
                    size = pd.array([n_bytes], dtype="Int64")
                    yield pd.DataFrame({"archive_path": [path], "member": [member], "period": [period], "n_bytes": size, "content": [data]})

    return archives.select("archive_path", "content").mapInPandas(_extract, MEMBER_SCHEMA)


def member_files(members: DataFrame, name_regex: str = r"^[^/]*_lvr_land_[^/]*\.csv$") -> DataFrame:
    """Registry CSV members as files ``<period>/<member>``, with their size."""
    return members.where(F.col("member").rlike(name_regex)).select(
        F.concat_ws("/", "period", "member").alias("file_path"), "n_bytes", "content"
    )


def member_texts(members: DataFrame) -> DataFrame:
    """``(file_path, text)`` of the non-empty registry CSV members, decoded as UTF-8."""
    files = member_files(members)
    return files.where(F.col("n_bytes") > 0).select("file_path", F.make_valid_utf8(F.col("content").cast("string")).alias("text"))


CHECK_SCHEMA = "archive_path string, member string, listed_bytes long, actual_bytes long"


def check_members(archives: DataFrame) -> DataFrame:
    """Each archive's members against its own ``manifest.csv`` (a line ``name,bytes`` for each).

    One row per member listed or present, the manifest left out, with ``status``
    ok, size_differs, missing (only listed) or unlisted (only present). Members are
    unpacked to count their bytes. An archive that can't be opened or unpacked
    gives one row without a member, with status broken.
    """

    def _compare(batches):
        """Yield listed and actual sizes per member; runs on executors, one archive at a time."""
        import csv
        import io
        import zipfile
        import zlib

        import pandas as pd

        def sizes(content):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                actual = {}
                for info in zf.infolist():
                    if not info.is_dir():
                        with zf.open(info) as member:
                            actual[info.filename] = sum(map(len, iter(lambda: member.read(1 << 20), b"")))
                manifest = zf.read("manifest.csv").decode("utf-8-sig", "replace") if "manifest.csv" in actual else ""
            listed = {r["name"]: r["bytes"] for r in csv.DictReader(io.StringIO(manifest)) if r.get("name")}
            return [(m, listed.get(m), actual.get(m)) for m in sorted(listed.keys() | actual.keys()) if m != "manifest.csv"]

        for batch in batches:
            for path, content in zip(batch["archive_path"], batch["content"]):
                try:
                    rows = sizes(bytes(content or b""))
                except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
                    rows = [(None, None, None)]
                found = pd.DataFrame(rows, columns=["member", "listed_bytes", "actual_bytes"])
                for column in ("listed_bytes", "actual_bytes"):
                    found[column] = pd.to_numeric(found[column], errors="coerce").astype("Int64")
                yield found.assign(archive_path=path)[["archive_path", "member", "listed_bytes", "actual_bytes"]]

    sizes = archives.select("archive_path", "content").mapInPandas(_compare, CHECK_SCHEMA)
    status = (
        F.when(F.col("member").isNull(), "broken")
        .when(F.col("actual_bytes").isNull(), "missing")
        .when(F.col("listed_bytes").isNull(), "unlisted")
        .when(F.col("listed_bytes") != F.col("actual_bytes"), "size_differs")
        .otherwise("ok")
    )
    return sizes.withColumn("status", status)


def archives_to_fetch(checked: DataFrame) -> DataFrame:
    """``archive_path`` of the archives to download again: those with any status but ok."""
    return checked.where("status != 'ok'").select("archive_path").distinct()
