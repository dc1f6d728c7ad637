"""Extract the main text of web pages.

A page is cut into its leaf blocks: text between the tags that start or end a
block.  A linear-chain conditional random field labels them as main text or
not, from the tags around them and from their own text, and Viterbi's algorithm
finds the best labels of a page.  The field is trained on pages whose mark-up
says where the article is; during training that mark-up often gives way to a
plain ``div``, so that articles are found on pages without it as well, and
paragraphs in comments, notices and the like are put in between, so that these
are known on pages that hold them even if no training page does.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.words import text_slices

# Pages that the field is trained on at most.
TRAINING_PAGES = 300
# Characters of the longest page that it is trained on.
LONGEST_TRAINING_PAGE = 200_000
_FEATURES = 1 << 13

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                  r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
_HAS = {name: re.compile(rf"<{name}\b", re.I) for name in ("article", "main")}
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr br img input".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset({"article", "main", "=main", "=article"})
_ASIDE = frozenset({"nav", "footer", "aside", "form", "button", "dialog", "menu", "=nav", "=navigation", "=menu", "=footer",
                    "=sidebar", "=ad", "=ads", "=advert", "=banner", "=promo", "=cookie", "=notice", "=comments", "=comment",
                    "=disqus", "=related", "=share", "=newsletter", "=breadcrumb", "=complementary", "=contentinfo"})

# Weights of a block's own text before training.
_TEXT_WEIGHTS = {"always": -1.0, "links 2": -2.0, "links 3": -2.0, "words 4": 2.0, "words 5": 2.0, "words 6": 2.0, "words 7": 2.0}


def leaf_blocks(page: str) -> list[tuple[str, frozenset[str], float]]:
    """Text, names around it (tags; classes, ids and roles after ``=``) and share of link text of each leaf block."""
    blocks: list[tuple[str, frozenset[str], float]] = []
    stack: list[tuple[str, frozenset[str]]] = []
    parts: list[str] = []
    linked, done = 0, 0
    content = next((name for name, tag in _HAS.items() if tag.search(page)), None)

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append((text, stack[-1][1] if stack else frozenset(), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for match in _TAG.finditer(page):
        text = page[done:match.start()]
        done = match.end()
        if text:
            parts.append(text)
            linked += len(text) if stack and "a" in stack[-1][1] else 0
        name = (match[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close()
        elif name == "br":
            parts.append(" ")
        if name in _EMPTY:
            continue
        if match[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if at is not None:
                del stack[at:]
            continue
        if name in ("p", "li"):  # a new one ends the one before, with all that was left open in it
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in (name, "ul", "ol", "div", "article", "body")), None)
            if at is not None and stack[at][0] == name:
                del stack[at:]
        words = " ".join("".join(m) for m in _NAMES.findall(match[4])).lower()
        around = (stack[-1][1] if stack else frozenset()) | {name} | {f"={w}" for w in re.split(r"[^a-z0-9]+", words) if w}
        if name == "header" and (content not in around if content else all(tag in ("html", "body") for tag, _ in stack)):
            around |= {"=banner"}  # the head of the site, not of its article
        stack.append((name, around))
    parts.append(page[done:])
    close()
    return blocks


def _features(text: str, around: frozenset[str], linked: float) -> list[str]:
    words = text.count(" ") + 1
    return ["always", f"words {min(words.bit_length(), 7)}", f"links {round(linked * 3)}",
            f"stops {min(3, sum(map(text.count, '.!?')))}", f"ends {text[-1] in '.!?:;'}", f"capital {text[0].isupper()}",
            f"copyright {'©' in text}", *around]


def _encoded(blocks: list[tuple[str, frozenset[str], float]], hidden: frozenset[str] = frozenset()) -> list[np.ndarray]:
    """Feature numbers of each block, without those of hidden names; a hidden article is a ``div``."""
    return [np.array([_number(name) for name in _features(
        text, (around | {"div"} if around & hidden & _ARTICLE else around) - hidden, linked)]) for text, around, linked in blocks]


def _number(name: str) -> int:
    value = 2166136261
    for byte in name.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) % _FEATURES


class BlockField:
    """Weights of the conditional random field: a score per feature for main text, and one per pair of labels."""

    def __init__(self) -> None:
        self.weights = np.zeros(_FEATURES)
        self.steps = np.zeros((2, 2))

    def _scores(self, blocks: list[np.ndarray]) -> np.ndarray:
        return np.array([[0.0, self.weights[names].sum()] for names in blocks])

    def learn(self, blocks: list[np.ndarray], labels: list[int], rate: float) -> None:
        """One step up the likelihood of a page's labels, by forward and backward sums."""
        scores = self._scores(blocks)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(scores)):
            ahead[t] += np.logaddexp(*(ahead[t - 1][:, None] + self.steps))
        for t in range(len(scores) - 2, -1, -1):
            back[t] = np.logaddexp(*(self.steps + scores[t + 1] + back[t + 1]).T)
        total = np.logaddexp(*ahead[-1])
        change = np.zeros((2, 2))
        for t, names in enumerate(blocks):
            self.weights[names] += rate * (labels[t] - np.exp(ahead[t, 1] + back[t, 1] - total))
            if t:
                change -= np.exp(ahead[t - 1][:, None] + self.steps + scores[t] + back[t] - total)
                change[labels[t - 1], labels[t]] += 1
        self.steps += rate * change

    def decode(self, blocks: list[np.ndarray]) -> list[int]:
        """The most likely labels of a page."""
        if not blocks:
            return []
        scores = self._scores(blocks)
        best, origins = scores[0], []
        for score in scores[1:]:
            options = best[:, None] + self.steps
            origins.append(options.argmax(axis=0))
            best = options.max(axis=0) + score
        labels = [int(best.argmax())]
        for origin in reversed(origins):
            labels.append(int(origin[labels[-1]]))
        return labels[::-1]

    def main_text(self, page: str) -> str:
        """The blocks of main text, one per line."""
        blocks = leaf_blocks(page)
        return "\n".join(block[0] for block, label in zip(blocks, self.decode(_encoded(blocks))) if label)


def marked_labels(blocks: list[tuple[str, frozenset[str], float]]) -> list[int]:
    """Labels that a page's own mark-up gives: inside its article, and in nothing set apart."""
    return [int(bool(around & _ARTICLE) and not around & _ASIDE) for _, around, _ in blocks]


def _own_names(blocks: list[tuple[str, frozenset[str], float]], labels: list[int]) -> frozenset[str]:
    """Classes, ids and roles that all of a page's main text has around it, and nothing else."""
    shared = frozenset.intersection(*(around for (_, around, _), label in zip(blocks, labels) if label))
    others = frozenset().union(*(around for (_, around, _), label in zip(blocks, labels) if not label))
    return frozenset(name for name in shared - others if name.startswith("="))


def _with_asides(blocks: list[tuple[str, frozenset[str], float]], labels: list[int], paragraphs: list[str],
                 random: np.random.Generator) -> tuple[list[tuple[str, frozenset[str], float]], list[int]]:
    """A page with some paragraphs put in as comments, notices and the like."""
    blocks, labels = list(blocks), list(labels)
    for name in random.choice(sorted(_ASIDE), 3, replace=False):
        at = int(random.integers(len(blocks) + 1))
        around = blocks[min(at, len(blocks) - 1)][1] | {str(name)} | ({"div", "section"} if random.random() < 0.5 else {"div"})
        texts = [paragraphs[i] for i in random.integers(len(paragraphs), size=random.integers(1, 4))]
        blocks[at:at] = [(text, around, 0.0) for text in texts]
        labels[at:at] = [0] * len(texts)
    return blocks, labels


def train_field(pages: list[str], passes: int = 8, seed: int = 4) -> BlockField:
    """Train on pages whose mark-up names an article; others are passed over.

    Without any such page the field takes blocks of eight words and more that
    are neither links nor set apart.
    """
    random = np.random.default_rng(seed)
    field = BlockField()
    for name in _ARTICLE:
        field.weights[_number(name)] = 1.0
    for name in _ASIDE:
        field.weights[_number(name)] = -8.0
    for name, weight in _TEXT_WEIGHTS.items():
        field.weights[_number(name)] = weight
    known = [(blocks, labels) for blocks in map(leaf_blocks, pages) if any(labels := marked_labels(blocks))]
    paragraphs = [block[0] for blocks, labels in known for block, label in zip(blocks, labels) if label]
    for done in range(passes):
        for at in random.permutation(len(known)):
            blocks, labels = known[at]
            article = _ARTICLE | _own_names(blocks, labels)
            hidden = [frozenset(), article, article | _ASIDE][random.choice(3, p=[0.3, 0.45, 0.25])]
            if not hidden & _ASIDE:
                blocks, labels = _with_asides(blocks, labels, paragraphs, random)
            field.learn(_encoded(blocks, hidden), labels, 0.1 / (1 + done))
    return field


def training_sample(pages: DataFrame, most: int) -> list[str]:
    """At most ``most`` different pages whose mark-up names an article, chosen by a hash of their text.

    The hashes are chosen first, so that only the chosen pages reach the driver.
    """
    marked = pages.where(f"length(html) <= {LONGEST_TRAINING_PAGE} and html rlike '(?i)<(article|main)'") \
        .select("html", F.xxhash64("html").alias("hash"))
    chosen = [row.hash for row in marked.select("hash").distinct().orderBy("hash").limit(most).collect()]
    if not chosen:
        return []
    return [row.html for row in marked.where(F.col("hash") <= chosen[-1]).groupBy("hash").agg(F.min("html").alias("html"))
            .orderBy("hash").collect()]


def extract_main_text(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page, its blocks joined by line ends.

    The field is trained on at most ``training_pages`` different pages of up to
    ``LONGEST_TRAINING_PAGE`` characters; all pages are extracted whole.  Null
    and empty pages, and those without main text, have an empty text.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    field = train_field(training_sample(pages, training_pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "html"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"),
                     pa.array([field.main_text(page) for page in texts.to_pylist()], pa.string())],
                    names=["page_id", "url", "text"])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return pages.withColumn("url", F.col("url").cast("string")).mapInArrow(extract, schema)


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of all pages and its length in code points."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
