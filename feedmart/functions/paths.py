"""Lake path conventions: `<date>/<channel>/<name>` under the message and image folders."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    get,
    length,
    lit,
    ltrim,
    octet_length,
    overlay,
    regexp_extract,
    size,
    split,
    substring_index,
    when,
)

# Default folder locations, relative to the lake root.
MESSAGE_FOLDER = "data/raw/messages"
IMAGE_FOLDER = "data/raw/images"
SUMMARY_FILE_NAME = "_scrape_metadata.json"

_DATE_CHANNEL_PREFIX_REGEX = r"\A[^/]+/[^/]+/"
_IMAGE_SUFFIX_REGEX = r"\.(?:jpg|png)\z"


def path_parts(
    file_path: Column, channel_col: str = "channel_username"
) -> list[Column]:
    """Split a `<date>/<channel>/<name>` path into `date_dir`, the column named by `channel_col`, and `file_name`."""
    return [
        date_folder(file_path).alias("date_dir"),
        substring_index(substring_index(file_path, "/", 2), "/", -1).alias(channel_col),
        substring_index(file_path, "/", -1).alias("file_name"),
    ]


def date_folder(file_path: Column) -> Column:
    return substring_index(file_path, "/", 1)


def channel_folder(file_path: Column) -> Column:
    """Return the second path segment, or null if the path has fewer than three segments."""
    segments = split(file_path, "/")
    return when(size(segments) >= 3, get(segments, 1))


def is_message_file(file_path: Column) -> Column:
    """Check for a JSON file directly under `<date>/<channel>/`, excluding underscore-prefixed metadata files."""
    return file_path.rlike(_DATE_CHANNEL_PREFIX_REGEX + r"(?!_)[^/]*\.json\z")


def is_summary_file(file_path: Column) -> Column:
    return file_path.rlike(_DATE_CHANNEL_PREFIX_REGEX + rf"\Q{SUMMARY_FILE_NAME}\E\z")


def is_image_file(file_path: Column) -> Column:
    """Check for an image directly under `<date>/<channel>/`, where the image load job expects it."""
    return file_path.rlike(_DATE_CHANNEL_PREFIX_REGEX + "[^/]*" + _IMAGE_SUFFIX_REGEX)


def is_picture(file_path: Column) -> Column:
    """Check for an image file extension, regardless of directory depth."""
    return file_path.endswith(".jpg") | file_path.endswith(".png")


def is_safe_relative_path(path: Column) -> Column:
    """Check that a relative path has no directory traversal and that every segment is a valid file name."""
    has_valid_segments = forall(
        split(path, "/"),
        lambda name: ~name.isin("", ".", "..") & (octet_length(name) < 256),
    )
    return has_valid_segments & ~path.contains("\0")


def image_path(file_path: Column, folder: str = IMAGE_FOLDER) -> Column:
    """Prepend the image folder to build the path stored in payloads and tables."""
    return concat(lit(folder + "/"), file_path)


def strip_leading_slashes(path: Column) -> Column:
    return ltrim(path, lit("/"))


def replace_path_prefix(
    stored_path: Column, old_folder: str, new_folder: str
) -> Column:
    """Replace the `old_folder` prefix with `new_folder`, leaving leading slashes and non-matching paths unchanged."""
    path = strip_leading_slashes(stored_path)
    start = length(stored_path) - length(path) + 1
    new_path = overlay(stored_path, lit(new_folder), start, len(old_folder))
    return when(path.startswith(old_folder + "/"), new_path).otherwise(stored_path)


def message_id_in_name(file_name: Column) -> Column:
    """Parse the message id from the second underscore-separated token; null unless it is digits that fit a bigint."""
    token = get(split(file_name, "_"), 1)
    return when(token.rlike(r"\A[0-9]+\z"), token.try_cast("bigint"))


def photo_in_path(path: Column) -> Column:
    """Extract the trailing photo id from an image path as a string, or null if absent. Reposts share the same id."""
    digits = regexp_extract(
        substring_index(path, "_", -1), r"\A([0-9]+)" + _IMAGE_SUFFIX_REGEX, 1
    )
    return when(path.contains("_") & (digits != ""), digits)
