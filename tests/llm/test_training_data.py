"""Each operator against a plain version on small rows, with odd rows among them.

All texts, names, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from chronolog.llm.chat_perspectives import perspectives
from chronolog.llm.decontamination import benchmark_overlap, contaminated_words
from chronolog.llm.graded_quality import expected_grades, fit_grades
from chronolog.llm.line_dedup import remove_repeated_lines
from chronolog.llm.near_duplicates import near_duplicate_groups
from chronolog.llm.packing import pack
from chronolog.llm.personal_data import all_spans, find_personal_data, trained
from chronolog.llm.quality_rules import quality_rules
from chronolog.llm.secret_scan import find_secrets
from chronolog.llm.similarity_sketch import EMPTY, sketches
from chronolog.llm.token_counts import token_counts
from chronolog.llm.word_pieces import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, hash string, n long"


def words(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abdegiklmnorstu"), draw.integers(2, 8))) for _ in range(n))


def table(spark, texts: list) -> object:
    """Documents with a null language now and then and columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", "x", 7) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "one", "ÀÉ ß ＡＢ İstanbul's", "a" * 70_000, words(1, 30_000), "<|endoftext|> x<|endoftext|>y"]


def rows(df, key="doc_id") -> dict:
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicate_groups, remove_repeated_lines, quality_rules, pack, token_counts, find_secrets, find_personal_data,
        lambda docs: benchmark_overlap(docs, docs.selectExpr("doc_id item_id", "text")),
        lambda docs: expected_grades(docs, fit_grades(docs, docs.selectExpr("doc_id", "1 grade"), 2)),
    ],
)
def test_odd_rows_and_empty_table(spark, operator):
    docs = table(spark, ODD)
    assert set(rows(operator(docs))) == set(range(len(ODD)))
    assert operator(docs.limit(0)).count() == 0


def test_tokens_match_the_library(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    docs = table(spark, ODD + [words(i, 900) for i in range(4)])
    expected = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()}
    for common in (3, 1000):
        assert {k: r["n_tokens"] for k, r in rows(token_counts(docs, common=common)).items()} == {k: len(v) for k, v in expected.items()}

    pieces = sorted(pack(docs, length=64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    ends = 0
    found = {k: [] for k in expected}
    for r in pieces:
        assert r["sequence_id"] * 64 + r["offset"] == ends and r["start"] == len(found[r["doc_id"]])
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        ends += r["length"]
    assert found == {k: [*v, 1] for k, v in expected.items()}


def test_near_duplicates_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    texts = []
    for family in range(4):
        base = words(10 + family, 120).split()
        for _ in range(25):  # copies of copies, so links form chains
            texts.append(" ".join(base))
            if draw.random() < 0.8:
                base = list(base)
                base[draw.integers(len(base))] = f"new{len(texts)}"
    texts += ODD[:4] + ["one", "ONE", texts[0]]
    shingles = []
    for t in texts:
        w = (t or "").lower().split()
        shingles.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(shingles):
            for j, b in enumerate(shingles[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = rows(near_duplicate_groups(table(spark, texts)))
    assert [found[i]["component_id"] for i in range(len(texts))] == root
    assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, shingles))


def test_every_coordinate_of_a_sketch_fills():
    sets = [np.arange(n, dtype=np.uint64) * np.uint64(977) for n in (0, 1, 5, 4000)]
    found = sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 64)
    assert (found[0] == EMPTY).all() and not (found[1:] == EMPTY).any()


def test_decontamination_in_one_and_several_parts(spark):
    item, short = words(50, 30), "seven small words make one whole item"
    texts = [words(51, 40) + " " + item.upper() + " " + words(52, 9), " ".join(item.split()[3:13]), " ".join(item.split()[3:12]), f"x {short}. y", None]
    benchmark = spark.createDataFrame([("q1", item), ("q2", short), ("q3", None), ("q4", item)], "item_id string, text string")
    for size in (1 << 20, 100):
        found = rows(benchmark_overlap(table(spark, texts), benchmark, size).withColumn("hit", contaminated_words()))
        assert [found[i]["hit"] for i in range(5)] == [30, 10, 0, 7, 0]
        assert [found[i]["items"] for i in range(5)] == [["q1", "q4"], ["q1", "q4"], [], ["q2"], []]


def test_repeated_passages_go_and_first_ones_stay(spark):
    passage = [words(60 + i, 18) for i in range(4)]
    own = [words(70 + i, 20) for i in range(6)]
    texts = ["\n".join([own[0], *passage, own[1]]), "\n".join([own[2], "", *passage, own[3]]), "\n".join([own[4], passage[0], own[5]]), "\n".join(passage * 2), None]
    found = rows(remove_repeated_lines(table(spark, texts)))
    assert [found[i]["text"] for i in range(5)] == [texts[0], "\n".join([own[2], "", own[3]]), texts[2], "", None]


def test_words_of_a_line_are_counted_however_far_apart(spark):
    tabbed, padded = words(80, 60).replace(" ", "\t"), "Name" + " " * 40 + "Date"
    own = [words(81 + i, 20) for i in range(2)]
    texts = ["\n".join([own[i], tabbed, own[i][::-1], padded]) for i in range(2)]
    found = rows(remove_repeated_lines(table(spark, texts)))
    assert [found[i]["text"] for i in range(2)] == [texts[0], "\n".join([own[1], own[1][::-1], padded])]


def test_few_texts_take_the_same_path_as_many(spark):
    """A join that turns from broadcast to shuffled as tables grow makes disk use jump."""
    passage = words(83, 60)
    left = remove_repeated_lines(table(spark, [passage, passage, words(84, 60)]))
    assert [rows(left)[i]["removed_lines"] for i in range(3)] == [0, 1, 0]
    assert "BroadcastHashJoin" not in left._jdf.queryExecution().executedPlan().toString()


def test_quality_rules_follow_the_source(spark):
    good = [words(100 + i, 60) for i in range(300)]
    marked = " ".join(w + "###" for w in good[0].split())
    found = rows(quality_rules(table(spark, [*good, marked, "few words", " ".join(good[1].split()[:10] * 6)])))
    assert sum(found[i]["kept"] for i in range(300)) == 300
    assert (found[300]["kept"], found[300]["base_failed"], found[300]["n_symbols"]) == (False, False, 180)
    assert found[301]["base_failed"] and found[302]["n_repeat_words"] == 60


def test_personal_data_beyond_the_strict_forms(spark):
    text = "é call (523) 555-1055 or +1 523 555 1055, mail ab.c@mail.example.com, on 2024-03-01 at 12:30 for 1,234.50"
    spans = {(kind, text[a:b]) for kind, a, b in all_spans(text, trained())}
    assert spans == {("phone", "(523) 555-1055"), ("phone", "+1 523 555 1055"), ("email", "ab.c@mail.example.com")}


def test_raised_and_circled_digits_are_no_digits(spark):
    texts = ["1990 1991 1992 1993²", "4 ③ 1990 1991 1992 199", "call (523) 555-1055² or"]
    found = rows(find_personal_data(table(spark, texts)))
    assert [[texts[i][s["start"] : s["end"]] for s in found[i]["spans"]] for i in range(3)] == [[], [], ["(523) 555-1055"]]


@pytest.mark.parametrize("between", ["|b7c|", " b7 ", " ab12 "])
def test_long_lists_of_numbers_are_read_whole(between):
    numbers = [f"(523) 555-{n}" for n in range(1000, 2000)]
    text = between.join(numbers)
    assert [text[a:b] for _, a, b in all_spans(text, trained())] == numbers


def test_secrets_but_no_names(spark):
    secret = "q7Zx0Vb9Kp2Lw8Rt5Jd3Hf6M"  # made up
    texts = [f"é use {secret} here", "see get_user_name_by_account_id or D41D8CD98F00B204E9800998ECF8427E", 'API_key: "abc123"', "secret = ab", "AKIA" + "Q7" * 8]
    found = rows(find_secrets(table(spark, texts)))
    kinds = [[(s["kind"], texts[i][s["start"] : s["end"]]) for s in found[i]["spans"]] for i in range(5)]
    assert kinds == [[("random", secret)], [], [("assign", 'API_key: "abc123')], [], [("access", texts[4])]]


def test_random_letters_are_secrets_and_joined_words_are_not(spark):
    keys = ["qZxVbKpLwRtJdHfMGsYc", "XkqPvzWmTbRjLdHgNcFy12", "zqxvkwpjtrmbndhgfcys", "QKZXV-WPJTR-MBNDH-GFCYS"]  # made up
    names = ["INTERNATIONALIZATION_SIZE", "is_it_on_or_is_it_off_at_12", "AbstractConnectionFactoryBuilder", "Rindfleischetikettierung", "usr/share/doc/packages"]
    found = rows(find_secrets(table(spark, keys + names)))
    assert [[s["kind"] for s in found[i]["spans"]] for i in range(9)] == [["random"]] * 4 + [[]] * 5


def test_every_speaker_gets_the_dialogue(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, "cy", "Yes"), (2, 0, None, "?"), (None, 0, "ann", "Lost")]
    found = perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["conv_id"], r["speaker"]) for r in found} == {(1, "ann"), (1, "bob"), (1, "cy"), (2, None), (None, "ann")}
    ann = next(r for r in found if r["conv_id"] == 1 and r["speaker"] == "ann")
    assert ann["text"] == "<|system|>\nBe kind.\n<|assistant|>\nHi\n<|user name=bob|>\n\n<|user name=cy|>\nYes\n"
    assert [ann["text"][s["start"] : s["end"]] for s in ann["spans"]] == ["Hi\n"]


def test_grades_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    grade = "case when toxic = 1 then 0 when quality = 0 then 1 else 2 end"
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", f"{grade} as grade", "doc_id % 4 = 0 as test")
    graded = expected_grades(docs, fit_grades(docs, labels.where("not test"), 3)).join(labels.where("test"), "doc_id").collect()
    right = [(r["reaches"][-1] >= 0.5) == (r["grade"] == 2) for r in graded]
    assert np.mean(right) > 0.93
