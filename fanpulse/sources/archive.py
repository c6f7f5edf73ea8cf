"""Archive search pages.

A page is one JSON object holding ``results`` (the posts, newest first) and the request's
parameters. The downloader stores pages as ``<Account>-Posts-Data/<year>/<month>/<file>.json``,
the month folder being a short (``Mar``) or long (``March``) English name; some pages also have a
copy under ``<Account>-Posts-Data/PerYear/<year>/``. The folder, not the post's own time, decides
the period a post reports under.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import schemas
from fanpulse.functions.text import java_literal
from fanpulse.sources.paths import source_path

# Month folder names, exact case: the three-letter and the full English names.
MONTH_NUMBERS: dict[str, int] = {
    **{calendar.month_abbr[m]: m for m in range(1, 13)},
    **{calendar.month_name[m]: m for m in range(1, 13)},
}

# <Account>-Posts-Data/<year>/<month>/<file>
PERIOD_PAGE = r"^(.*)-Posts-Data/([0-9]{4})/([^/]+)/([^/]+)$"
ACCOUNT_PREFIX = r"^(.*?)-Posts-Data(/|$)"


def _month_number(folder: Column) -> Column:
    pairs = []
    for name, number in MONTH_NUMBERS.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.element_at(F.create_map(*pairs), folder)


def page_layout(pages: DataFrame, path_col: str = "page_path") -> DataFrame:
    """Add ``account``, ``year``, ``month_folder``, ``period`` (``yyyy-MM``) and ``is_copy``.

    ``account`` is the path text before ``-Posts-Data``. A path of the period layout with a known
    month name gets its period; a ``PerYear`` copy or any other layout gets a null period and is a
    copy. Only string functions on one column: no shuffle.
    """
    p = F.col(path_col)
    account = F.regexp_extract(p, ACCOUNT_PREFIX, 1)
    year = F.regexp_extract(p, PERIOD_PAGE, 2)
    folder = F.regexp_extract(p, PERIOD_PAGE, 3)
    month = _month_number(folder)
    is_period = p.rlike(PERIOD_PAGE) & month.isNotNull()
    period = F.when(is_period, F.format_string("%s-%02d", year, month))
    return pages.withColumns(
        {
            "account": F.when(p.rlike(ACCOUNT_PREFIX), account),
            "year": F.when(is_period, year.cast("int")),
            "month_folder": F.when(is_period, folder),
            "period": period,
            "is_copy": ~F.coalesce(is_period, F.lit(False)),
        }
    )


def archive_posts(
    pages: DataFrame, fields: Iterable[str] | None = None, include_copies: bool = False
) -> DataFrame:
    """One row per element of ``results`` of every period-folder page (copies are skipped unless
    ``include_copies``).

    Repeated elements stay; an empty or null ``results`` gives no row. Output columns: ``account``,
    ``period``, ``year``, ``month_folder``, ``page_path`` and the requested post fields (all
    top-level fields by default); a nested path such as ``user.screen_name`` becomes
    ``user_screen_name``. The folder filter runs on pages, before the explode. Only the requested
    fields' arrays are zipped and exploded, so a columnar scan reads just those nested fields.
    """
    wanted = list(fields) if fields is not None else [f.name for f in schemas.ARCHIVE_POST.fields]
    names = {path.replace(".", "_"): path for path in wanted}
    labelled = page_layout(pages)
    if not include_copies:
        labelled = labelled.where(~F.col("is_copy"))
    zipped = F.arrays_zip(*[F.col(f"results.{path}").alias(name) for name, path in names.items()])
    exploded = labelled.select(
        "account", "period", "year", "month_folder", "page_path", F.explode(zipped).alias("r")
    )
    return exploded.select(
        "account", "period", "year", "month_folder", "page_path", *[F.col(f"r.{n}").alias(n) for n in names]
    )


def read_archive_json(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Read raw page files (one JSON object each) into the stored page shape.

    Returns ``page_path`` (relative to ``root`` when given), ``results`` and
    ``request_parameters``. Each file is one record, so parallelism comes from the number of files.
    """
    reader = spark.read.schema(schemas.ARCHIVE_PAGE_FILE).option("multiLine", True)
    df = reader.json(paths)
    path = source_path()
    if root is not None:
        prefix = root.rstrip("/") + "/"
        rel = F.regexp_extract(path, r"^.*?" + java_literal(_strip_scheme(prefix)) + r"(.*)$", 1)
        path = F.when(rel != "", rel).otherwise(path)
    return df.select(
        path.alias("page_path"),
        F.col("results"),
        F.col("requestParameters").alias("request_parameters"),
    )


def archive_period_glob(root: str, periods: Iterable[str]) -> str:
    """One glob covering every requested period's month folders (short and long names)."""
    folders = []
    for period in sorted(set(periods)):
        year, month = period.split("-")
        m = int(month)
        folders.append(f"{year}/{{{calendar.month_abbr[m]},{calendar.month_name[m]}}}")
    return f"{root.rstrip('/')}/*-Posts-Data/{{{','.join(folders)}}}/*"


def read_archive_periods(spark: SparkSession, root: str, periods: Iterable[str]) -> DataFrame:
    """Read only the requested months' page files under ``root``; copies and other months are not
    listed at all. Same columns as ``read_archive_json``; no matching file gives no row."""
    try:
        return read_archive_json(spark, archive_period_glob(root, periods), root=root)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        empty = spark.createDataFrame([], schemas.ARCHIVE_PAGE_FILE)
        return empty.select(
            F.lit(None).cast("string").alias("page_path"),
            "results",
            F.col("requestParameters").alias("request_parameters"),
        )


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1] if path.startswith("file:") else path
