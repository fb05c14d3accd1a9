"""Find personal data, and the terms that give it away by how often they share a text with it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.stages import saved
from sonara.session import ship_code
from sonara.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Nothing but digits can come before a match inside a run of digits, so each run is tried once.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{2,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches: each at sign with all the local characters before it that are still free."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of every address, card and phone number, by kind, then start."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _words(text: str, entities: list[tuple[int, int]]) -> Iterator[re.Match]:
    """The words of a text that touch none of its entities."""
    inside = bytearray(len(text))
    for start, end in entities:
        inside[start:end] = b"\1" * (end - start)
    return (m for m in WORD.finditer(text) if not any(inside[m.start() : m.end()]))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Entities of each text; where there are any, also its different words and the text itself."""
    for batch in batches:
        spans, entities, terms, held = [], [], [], []
        for text in batch["text"]:
            text = text or ""
            found = find_entities(text)
            spans.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found])
            entities.append(sorted({text[a:b].lower() for _, a, b in found}))
            terms.append(sorted({m[0].lower() for m in _words(text, [f[1:] for f in found])}) if found else [])
            held.append(text if found else None)
        yield batch.assign(spans=spans, entities=entities, terms=terms, text=held)


def _mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the places of each text's revealing terms to its spans."""
    for batch in batches:
        marked = []
        for text, spans, revealing in zip(batch["text"], batch["spans"], batch["revealing"]):
            spans = list(spans)
            if revealing is not None and len(revealing):
                wanted = set(revealing)
                words = _words(text, [(s["start"], s["end"]) for s in spans])
                spans += [{"kind": TERM, "start": m.start(), "end": m.end()} for m in words if m[0].lower() in wanted]
            marked.append(spans)
        yield batch[["doc_id"]].assign(spans=marked)


SPANS = "array<struct<kind:string,start:int,end:int>>"


def disclosing_spans(docs: DataFrame, disclosure: float = 0.8) -> DataFrame:
    """Spans to hide in every document: (doc_id, spans) with kind, start and end in code points.

    First the entities themselves: e-mail and IP addresses, card and phone
    numbers. Then, of kind ``term``, the words that would still reveal an entity
    of the same text, wherever they stand in it. How much a word tells about an
    entity is their pointwise mutual information over whole documents,
    PMI = log(p(entity | word) / p(entity)), as a share of what there is to know,
    -log p(entity). Words at or above ``disclosure`` are marked. p(entity | word)
    is estimated as if one more document held the word, with the entity in it as
    often as anywhere: rare words count for less, but those of an entity seen only
    once can still reveal it.

    Null and empty texts have no spans; null ids and repeated rows keep their rows.
    """
    ship_code(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scanned = saved(
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
        .mapInPandas(_scan, f"doc_id {id_type}, row long, text string, spans {SPANS}, entities array<string>, terms array<string>"), "entities")
    total = docs.count()
    texts = scanned.where(F.size("entities") > 0).select("row", "entities", "terms").dropDuplicates(["row"])
    held = texts.select("row", F.explode("entities").alias("entity"))
    share = F.col("n_entity") / total
    # A word in more texts than ``most`` tells too little, even if the entity is in as many of them as it can be.
    holding = held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") < total).select(
        "entity", share.alias("share"), ((F.col("n_entity") + 1) / F.pow(share, F.lit(1 - disclosure))).alias("most"))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    spread = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    beside = texts.select("row", F.explode("terms").alias("term")).join(spread, "term")
    pairs = saved(held.join(holding, "entity").join(beside, "row").where("n_term <= most").drop("most"), "pairs")
    told = F.log((F.col("both") + F.col("share")) / (F.col("n_term") + 1) / F.col("share"))
    revealing = (
        pairs.groupBy("entity", "term", "share", "n_term").agg(F.count("*").alias("both"))
        .where(told >= -disclosure * F.log("share")).select("entity", "term")
    )
    added = pairs.join(revealing, ["entity", "term"]).groupBy("row").agg(F.collect_set("term").alias("revealing"))
    return scanned.select("doc_id", "row", "text", "spans").join(added, "row", "left").mapInPandas(_mark, f"doc_id {id_type}, spans {SPANS}")


def hide_spans(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in brackets, terms removed; overlaps are hidden once."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["end"] > done:
            parts += [text[done : max(done, span["start"])], "" if span["kind"] == TERM else f"[{span['kind']}]"]
            done = span["end"]
    return "".join(parts) + text[done:]


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = disclosing_spans(read_table(spark, tables, "documents"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
