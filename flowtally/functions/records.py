"""Text renderings of result rows, as the jobs print or publish them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("null"))


def pair_line(word: str = "word", count: str = "cnt") -> Column:
    """'(word,n)', the line a file word count writes."""
    return F.format_string("(%s,%s)", _text(word), _text(count))


def weighted_message(word: str = "word", count: str = "cnt") -> Column:
    """'word====n', the message of the topic word count."""
    return F.concat(_text(word), F.lit("===="), _text(count))


def category_message(category: str = "category_id", count: str = "total_agg") -> Column:
    """'category n', the message of the category counter."""
    return F.concat_ws(" ", _text(category), _text(count))


def behavior_debug(ts_pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """The debug text of a behavior event, as the category counter logs each one:
    UserBehavior{user_id=1, item_id=2, category_id=c, behavior='buy', ts='...'}.
    Missing values print as null."""
    ts = F.coalesce(F.date_format("ts", ts_pattern), F.lit("null"))
    return F.concat(
        F.lit("UserBehavior{user_id="), _text("user_id"),
        F.lit(", item_id="), _text("item_id"),
        F.lit(", category_id="), _text("category_id"),
        F.lit(", behavior='"), _text("behavior"),
        F.lit("', ts='"), ts, F.lit("'}"),
    )
