"""Main text of web pages, by the container paths that the pages of a host agree on.

Every page votes for the path of the deepest container that holds nearly all of
its visible text, written as tags with generalised classes.  Spark counts the votes
of each host, and all of its pages are extracted again from the winning path.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A comment, an element whose content is no text, or a tag.
TAG = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|svg|iframe|select|button)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
CLASSES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that hold others and make up the path.
CONTAINERS = set("html body main article section div table tbody tr td ul ol dl nav header footer aside form figure".split())
#: Elements that start a block of text of their own.
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre th caption figcaption hr".split())
#: Elements that never belong to the article, and words of classes that say the same.
FURNITURE = set("nav footer aside form head".split())
FURNITURE_CLASS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|banner|promo|side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?"
    r"|footer|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|comments?|disqus|respond|share|sharing|social"
    r"|related|recommended|widget|masthead|site-header|top-?bar)(?:$|[\s_-])", re.I)
#: The share of a page's visible text that its main container holds at least.
NEARLY_ALL = 0.95


def read_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The page's blocks of text, each with the path of the containers around it, without furniture.

    A container whose class speaks of furniture is none if it holds most of the
    text, unless an article stands apart from it.
    """
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []  # tag, step of the path, hidden, places of doubtful containers
    blocks: list[tuple[tuple[str, ...], str, tuple[int, ...]]] = []
    parts: list[str] = []
    in_article: set[int] = set()

    def close_block() -> None:
        text = " ".join(entities.unescape("".join(parts)).split())
        if text and not (stack and stack[-1][2]):
            blocks.append((tuple(step for _, step, _, _ in stack), text, stack[-1][3] if stack else ()))
        parts.clear()

    end = 0
    for tag in TAG.finditer(page):
        parts.append(page[end:tag.start()])
        end = tag.end()
        name = (tag[3] or "").lower()
        if name in BLOCKS:
            close_block()
        elif name == "br":
            parts.append(" ")
        if name not in CONTAINERS and name != "head":
            continue
        if tag[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif not tag[4].endswith("/"):
            named = " ".join(a or b or c for a, b, c in CLASSES.findall(tag[4]))
            inside = any(step[0] in ("article", "main") for step in stack)
            hidden = bool(stack and stack[-1][2]) or name in FURNITURE or name == "header" and not inside
            doubtful = stack[-1][3] if stack else ()
            if name not in ("html", "body") and FURNITURE_CLASS.search(named):
                doubtful += (end,)
                if inside:
                    in_article.add(end)
            classes = sorted(set(re.sub(r"\d+", "#", named.lower()).split()))
            stack.append((name, ".".join([name, *classes]), hidden, doubtful))
    parts.append(page[end:])
    close_block()
    held = Counter()
    for _, text, doubtful in blocks:
        held.update(dict.fromkeys(doubtful, len(text)))
    total = sum(len(text) for _, text, _ in blocks)
    articles = [doubtful for path, _, doubtful in blocks if any(step.split(".")[0] in ("article", "main") for step in path)]
    shown = {place for place, size in held.items()
             if 2 * size > total and (place in in_article or all(place in around for around in articles))}
    return [(path, text) for path, text, doubtful in blocks if shown.issuperset(doubtful)]


def best_path(blocks: list[tuple[tuple[str, ...], str]]) -> str:
    """The path of the deepest container with nearly all of the text, but none inside an article; empty if there is none."""
    held = Counter()
    for path, text in blocks:
        end = next((k for k, step in enumerate(path, 1) if step.split(".")[0] == "article"), len(path))
        held.update({path[:k]: len(text) for k in range(1, end + 1)})
    least = NEARLY_ALL * sum(len(text) for _, text in blocks)
    return "/".join(max((path for path, size in held.items() if size >= least), key=len, default=()))


def text_at(blocks: list[tuple[tuple[str, ...], str]], path: str) -> str:
    """The blocks inside containers at ``path``, in page order."""
    steps = tuple(path.split("/")) if path else ()
    return "\n".join(text for around, text in blocks if around[: len(steps)] == steps)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``url_col``, ``text`` and ``path``, where the text was found.

    A page that doesn't have nearly all of its visible text at the host's path
    is of another kind and keeps its own.  Null or empty pages have an
    empty text, pages without a host vote for themselves, and repeated rows stay.
    """
    @F.pandas_udf("string")
    def vote(html: pd.Series) -> pd.Series:
        return html.map(lambda page: best_path(read_blocks(page or "")))

    @F.pandas_udf("text string, path string")
    def take(html: pd.Series, winner: pd.Series) -> pd.DataFrame:
        rows = []
        for page, path in zip(html, winner, strict=True):
            blocks = read_blocks(page or "")
            own = best_path(blocks)
            text = text_at(blocks, own)
            if path and path != own and len(shared := text_at(blocks, path)) >= NEARLY_ALL * len(text_at(blocks, "")):
                own, text = path, shared
            rows.append((text, own))
        return pd.DataFrame(rows, columns=["text", "path"])

    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         F.regexp_extract(F.lower(url_col), r"^[a-z]+://([^/:?#]+)", 1).alias("host"))
    votes = named.where("host <> ''").select("host", vote("html").alias("path")).where("path <> ''")
    counted = votes.groupBy("host", "path").count()
    winners = counted.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("winner"))
    found = named.join(winners, "host", "left").select("id", "url", take("html", "winner").alias("found"))
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "found.text", "found.path")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
