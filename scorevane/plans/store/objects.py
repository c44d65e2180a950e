"""List stored objects and fetch the ones referenced by manifests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorevane.functions import paths
from scorevane.functions.sql import literal
from scorevane.functions.text import strip
from scorevane.operators.layout import broadcast_if_small, create_names_df
from scorevane.sources.formats import publish
from scorevane.sources.inputs import read_input
from scorevane.sources.object_store import read_objects, with_content, with_text
from scorevane.sources.quarantine import report
from scorevane.workspace import checkpoint, resolve_output_folder


def read_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Read the files under the folder or bucket ``store`` if given, otherwise the ``store_objects`` table."""
    return (
        read_objects(spark, store)
        if store
        else read_input(spark, data_dir, "store_objects")
    )


def parse_manifest_lines(objects: DataFrame) -> DataFrame:
    """Return each manifest ``line`` with its line number, skipping blank lines and comments."""
    manifests = with_text(objects.filter("startswith(object_key, 'manifests/')"))
    lines = manifests.selectExpr(
        "object_key AS manifest_key",
        r"posexplode(split(content, '\n')) AS (place, text)",
    )
    lines = lines.selectExpr(
        "manifest_key", "place + 1 AS line_no", f"{strip('text')} AS line"
    )
    return lines.filter("line != '' AND NOT startswith(line, '#')")


def store_listing(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List each object's folder, name, size, modification time and table format without reading its content."""
    objects = read_store(spark, data_dir, store).selectExpr(
        "*", f"{paths.extension('object_key')} AS extension"
    )
    return objects.selectExpr(
        "object_key",
        f"{paths.folder('object_key')} AS folder",
        f"{paths.file_name('object_key')} AS file_name",
        "extension",
        f"{paths.infer_table_format('extension')} AS file_format",
        "size_bytes / 1048576 AS size_mb",
        "modified_at",
    )


def manifest_fetch_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store: str | None = None,
    prefix: str = "runs",
    keys: Sequence[str] = (),
    flatten: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Fetch the objects under ``prefix`` listed in the manifests or ``keys``, without failing on missing ones.

    Each object found is written once to ``fetched.parquet`` with its bytes (``data``) and its ``target_path``:
    the key without the prefix or, with ``flatten``, the file name. Missing and unreadable objects are reported
    in the same folder. A ``dry_run`` writes nothing.
    """
    objects = read_store(spark, data_dir, store)
    lines = parse_manifest_lines(objects)
    if keys:
        lines = lines.unionByName(
            create_names_df(spark, keys, "line"), allowMissingColumns=True
        )
    root = prefix.rstrip("/") + "/" if prefix else ""
    lines = lines.selectExpr(
        "manifest_key",
        "line_no",
        f"{literal(root)} || trim(LEADING '/' FROM line) AS object_key",
    )
    lines = checkpoint(lines)
    # Semi-join on the requested keys first, so other objects are neither read nor shuffled.
    requested_keys = broadcast_if_small(lines.select("object_key").distinct())
    fetched = with_content(objects.join(requested_keys, "object_key", "left_semi"))
    if not dry_run:
        folder = resolve_output_folder(spark, out_dir, "manifest-fetch")
        target_path = (
            paths.file_name("object_key")
            if flatten
            else f"substr(object_key, {len(root) + 1})"
        )
        fetched = publish(
            fetched.selectExpr("*", f"{target_path} AS target_path"),
            folder,
            "fetched.parquet",
        )
        report(
            lines.join(fetched, "object_key", "left_anti"), folder, "missing objects"
        )
        report(
            fetched.filter("problem IS NOT NULL").select("object_key", "problem"),
            folder,
            "unreadable objects",
        )
    return lines.join(fetched, "object_key", "left").selectExpr(
        "manifest_key",
        "line_no",
        "object_key",
        f"{paths.file_name('object_key')} AS file_name",
        "modified_at IS NOT NULL AS found",
        "size_bytes",
        "modified_at",
        "content",
    )
