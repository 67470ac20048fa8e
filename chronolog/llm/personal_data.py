"""Personal data in texts: strict forms, and what a trained segment model adds.

Patterns find e-mail and IP addresses, card and phone numbers in their usual forms. A
semi-Markov conditional random field, trained on written-out forms with made-up digits,
then reads what stands around digits and @ signs and adds forms that the patterns miss,
such as phone numbers without a country code.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.llm.segment_crf import SegmentCRF, luhn
from chronolog.llm.spans import SPANS, count_of, written
from chronolog.llm.tables import read_documents
from chronolog.llm.text_arrays import slices

KINDS = ["email", "ip", "card", "phone"]
NAME = re.compile(r"[A-Za-z0-9._%+-]+")
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NOT_NAME = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Words with a digit or @, next to each other: what the model reads, with a word before.
REGION = re.compile(r"(?<!\S)(?:[^\s0-9@]+[ ])?(?:[^\s0-9@]*[0-9@]\S*[ ]?)+")

# Forms to train on: # is any digit, and a card number gets its check digit.
FORMS = {
    "phone": ["+# (###) ###-####", "+## ### #######", "(###) ###-####", "###-###-####", "(###) ### ####", "+##-###-###-####", "###.###.####",
              "#-###-###-####", "(###)###-####", "(####) ######"],
    "card": ["#### #### #### ####", "####-####-####-####", "################", "####.####.####.####", "#### ###### #####", "####/####/####/####"],
    "ip": ["##.##.##.##", "###.#.#.#", "###.###.#.##"],
    "email": ["ab.##@mail#.example.com", "ab@example.org", "a.b@mail.example.com", "ab##@example.net"],
    "": ["####-##-##", "##:##", "##:##:##", "#,###.##", "####", "#", "##", "###", "#.##", "##.#", "#.#.#", "##/##/####", "####-####", "ab-####", "a#b#", "##%", "########",
         "### ### ####", "#### ####", "## ## ##", "a##f#b###c##e", "@ab", "#### #### #### ###", "###########", "##########", "################", "## - ##", "(##)", "(####)", "#### ## ## ## ##",
         "###-##-####", "##.####, ##.####", "##.####, -###.####", "###-#-##-######-#", "###-#-####-####-#", "#-###-#####-#", "#####-####", "###-####", "##.##.####", "##.##.## ##:##",
         "#,###,###", "###.###.###", "####/##", "##-##", "#.#.##.####", "##-#######", "###,### ###,###", "#### - ####", "(##) ##", "####-##-##T##:##:##"],
}
CUES = ["", "call ", "on ", "see the ", "no. ", "in ", "at ", "number "]
ENDS = ["", ".", ", and", " the", " or ##"]
# Plain groups of digits are a phone number only after such a word.
PLAIN_PHONES = ["### ### ####", "### ####", "##########", "#### ######", "### #### ####"]
PHONE_CUES = ["phone ", "phone: ", "tel ", "tel. ", "tel: ", "mobile ", "mobile: ", "cell ", "fax: ", "telephone "]


def _in_context(draw: random.Random, before: str, text: str, kind: str) -> tuple[str, list[tuple[int, int, str]]]:
    after = re.sub("#", "7", draw.choice(ENDS))
    return before + text + after, [(len(before), len(before) + len(text), kind)] if kind else []


def _examples() -> list[tuple[str, list[tuple[int, int, str]]]]:
    draw = random.Random(7)
    out = []
    for _ in range(6):
        for kind, forms in FORMS.items():
            for form in forms:
                while True:
                    text = re.sub("#", lambda _: draw.choice("0123456789"), form)
                    digits = re.sub(r"\D", "", text)
                    if kind == "card" and luhn(digits) or kind != "card" and not (len(digits) > 12 and luhn(digits)):
                        break
                out.append(_in_context(draw, draw.choice(CUES), text, kind))
        for form in PLAIN_PHONES:
            out += [_in_context(draw, cue, re.sub("#", lambda _: draw.choice("0123456789"), form), "phone") for cue in draw.sample(PHONE_CUES, 3)]
    draw.shuffle(out)
    return out


@cache
def trained() -> SegmentCRF:
    model = SegmentCRF(KINDS)
    model.fit(_examples())
    return model


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Around each @, so that words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and NAME.match(text, begin - 1, begin):
            begin -= 1
        host = HOST.match(text, at + 1)
        if begin < at and host:
            yield begin, host.end()
            done = host.end()
        else:
            done = at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Data in strict forms, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    short = lambda part: len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(short, m[0].split(".")))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def all_spans(text: str, model: SegmentCRF) -> list[tuple[str, int, int]]:
    """``base_spans`` and what the model adds beside them, by kind, then start."""
    base = base_spans(text)
    taken = bytearray(len(text)) if base else b""
    for _, start, end in base:
        taken[start:end] = b"\1" * (end - start)
    more = []
    for region in REGION.finditer(text):
        for start, end, kind in model.read(text, *region.span()):
            if not any(taken[start:end]):
                more.append((kind, start, end))
    return sorted(base + more, key=lambda x: (KINDS.index(x[0]), x[1]))


def _scan(model: SegmentCRF):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            possible = pc.match_substring_regex(batch["text"], "[0-9@]").to_pylist()
            texts = [batch["text"][i].as_py() if hit else "" for i, hit in enumerate(possible)]
            spans = (pa.array([as_rows(f(t)) for t in texts], kind) for f in (base_spans, lambda t: all_spans(t, model)))
            yield pa.record_batch([batch["doc_id"], *spans], ["doc_id", "base", "spans"])

    return run


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` (kind, start, end in characters) for each row of
    ``docs (doc_id, text)``, by kind, then start. ``base`` has the strict forms; ``spans`` has
    them and those the model adds, which never overlap them.

    A null or empty text has no spans. Repeated rows are read alike; an empty table
    gives no rows."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_scan(trained()), f"doc_id long, base {SPANS}, spans {SPANS}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data in strict forms each document has, by kind, a digest of
    where, all spans, and how many of them the model added."""
    found = find_personal_data(read_documents(spark, data_dir))
    counts = [count_of("base", kind).alias(f"n_{kind}") for kind in KINDS]
    added = (F.size("spans") - F.size("base")).cast("long").alias("n_added")
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"), added)
