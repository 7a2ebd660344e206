"""The corpus operators against brute force, on small rows with odd ones among them.

All texts, conversations and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tempfile
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapfold.llm import bpe, chat, decontaminate, langid, licenses, neardup
from snapfold.llm import passages, quality, rules, secrets, words

random.seed(7)
WORDS = [a + b for a in "bcdfgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "er")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, path string, keys string"


def prose(n, pool=None):
    return " ".join(random.choices(pool or WORDS, k=n))


def table(spark, texts):
    """Documents with ids from 0 on, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, None, -1, "p", "k") for i, t in enumerate(texts)], DOCS)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def near_texts():
    base = prose(120).split()
    copies = []
    for k in range(30):                      # a family with more and more changed words
        words = list(base)
        for i in random.sample(range(len(words)), k // 3):
            words[i] = f"x{k}y{i}"
        copies.append(" ".join(words))
    return [None, "", " \n", "Two words", "two WORDS", "one", *copies, copies[3], copies[3].upper(), prose(5000)]


@pytest.mark.parametrize("block", [neardup.BLOCK_SHINGLES, 500])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", block)       # 500 cuts the family into blocks
    texts = near_texts()
    sets = [shingles(t, 3) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = neardup.near_duplicates(table(spark, texts), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), smallest[i], smallest[i] == i) for i, s in enumerate(sets)}
    assert len(got) == len(texts)


def test_near_duplicates_without_rows_or_ids(spark):
    assert neardup.near_duplicates(table(spark, []).limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "z")],
                                 "doc_id long, text string")
    got = sorted(map(str, neardup.near_duplicates(docs).select("doc_id", "component_id", "kept").collect()))
    assert got == sorted(["Row(doc_id=None, component_id=4, kept=False)", "Row(doc_id=None, component_id=None, kept=True)",
                          *["Row(doc_id=4, component_id=4, kept=True)"] * 2])


def test_items_are_found_inside_long_documents(spark):
    items = [prose(40), prose(12), "Short one!", None, "", prose(25)]
    half = " ".join(items[0].split()[:20])
    texts = [prose(3000) + " " + items[0] + " " + prose(3000), items[1].upper(), "short ONE", half + prose(90),
             "a short one here", None, "", items[5] + ", " + items[1]]
    table_of_items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.find_test_items(table(spark, texts), table_of_items)
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(0, 0), (1, 1), (2, 2), (4, 2), (7, 1), (7, 5)]
    assert decontaminate.find_test_items(table(spark, texts), table_of_items.limit(0)).count() == 0


def test_secrets_are_scanned_once_per_content_and_rule(spark):
    texts = ["token=abcdef0123456789abcdef0123 é", "é PassWord : 'short'", "secret=token: abcdef", None, "",
             "AKIA" + "A1" * 9, "token=abcdef0123456789abcdef0123 é", "password=abcdefg password=hijklmn"]
    ledger = tempfile.mkdtemp(prefix="ledger-test-") + "/rows"
    docs = table(spark, texts)

    def found(rules):
        out = secrets.scan_versions(docs, ledger, rules)
        return {r.doc_id: r.s for r in out.select("doc_id", secrets.span_list(F.col("secrets")).alias("s")).collect()}

    expected = {0: "assign:0:32,hex:6:32", 1: "", 2: "", 3: "", 4: "", 5: "access:0:22",
                6: "assign:0:32,hex:6:32", 7: "assign:0:16,assign:17:33"}
    assert found(secrets.BASE_RULES) == expected
    assert spark.read.parquet(ledger).count() == 6      # null and empty are one content, and so are copies
    assert found(secrets.BASE_RULES) == expected
    assert spark.read.parquet(ledger).count() == 6
    more = (*secrets.BASE_RULES, secrets.Rule("accent", "é"))
    assert found(more)[1] == "accent:0:1"
    assert {len(r.rules) for r in spark.read.parquet(ledger).collect()} == {3, 1}
    clean = secrets.scan_versions(docs.withColumn("body", F.col("text")), ledger, text_column="body")
    assert {r.doc_id: r.t for r in clean.select("doc_id", secrets.redact(F.col("text"), F.col("secrets")).alias("t"))
            .collect()}[0] == "[secret] é"


def test_tokens_equal_the_public_library_and_decode_back(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "Hello  world's\n\n end", "<|endoftext|>x <|endoftext|>", "漢字 é😀 \x1c \x85 ²", "ab" * 900,
             " " * 300 + "x", prose(2000)]
    own = bpe.Tokenizer(bpe.read_vocabulary())
    rows = table(spark, texts).select("doc_id", bpe.encode(F.col("text"), own).alias("ids"))
    for r in rows.withColumn("back", bpe.decode(F.col("ids"), own)).collect():
        text = texts[r.doc_id] or ""
        expected = library.encode(text, add_special_tokens=False).ids
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in expected)
        assert r.back == text


def test_tokens_leave_the_workers_in_small_parts(spark):
    texts = [None, "", *[prose(5) for _ in range(2 * bpe.ROWS)]]
    tokenizer = bpe.Tokenizer(bpe.read_vocabulary())
    parts = [*tokenizer.round_trip(pa.array(texts))]
    assert [len(part) for part in parts] == [bpe.ROWS, bpe.ROWS, 2]
    expected = [(i, tokenizer.encode(t or ""), t or "") for i, t in enumerate(texts)]
    rows = table(spark, texts).coalesce(1).select("doc_id", bpe.encode_and_decode(F.col("text"), tokenizer).alias("c"))
    assert [(r.doc_id, bytes(r.c.ids), r.c.text) for r in rows.collect()] == expected
    assert rows.where("doc_id < 0").count() == 0


def test_conversations_come_back_from_formatted_text(spark):
    odd = r"\### Assistant: </turn>" + "\n"
    turns = [(1, 2, "assistant", odd), (1, 1, "user", odd), (1, 3, "assistant", None), (2, 1, None, ""),
             (2, 1, None, ""), (None, 1, "user", "lost"), (3, 0, "a: b", "c")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned_texts) for r in chat.read_turns(formatted).collect()}
    assert got == {1: ([("user", odd), ("assistant", odd), ("assistant", "")], [odd, ""]),
                   2: ([("", ""), ("", "")], []), 3: ([("a: b", "c")], [])}


def test_templates_fold_constants_and_refuse_code():
    assert chat._parse(chat._PIECE.split('a{{ "b" + "c" }}{% if "x" == "x" %}d{% else %}e{% end %}'), ())[0] == ["abcd"]
    for template in ("{{ message }}", "{{ message.text.upper }}", "{{ open('x') }}", "{% import os %}", "{% end %}",
                     "{% for m in messages %}"):
        with pytest.raises(ValueError):
            chat.compile_template(template)


def test_passages_go_from_later_documents(spark):
    shared, other = prose(60), prose(13)
    texts = [prose(30) + " " + shared, shared + " " + prose(20), None, "", prose(12), other, prose(4) + " " + other,
             other + " " + other, "\t".join(shared.split()), prose(9000)]
    words, first = [split(t) for t in texts], {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed)
           for r in passages.remove_repeated_passages(table(spark, texts)).collect()}
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        assert got[i] == (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone))
    assert passages.remove_repeated_passages(table(spark, []).limit(0)).count() == 0


def test_licences(spark):
    notice = ("x y Permission is hereby granted, free of charge, to ANY person obtaining a copy of the software")
    texts = ["Released under the MIT License. é MIT-license", notice, "granted charge permission obtaining", None, "",
             "the GNU General Public License", "mit", "license"]
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
           for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert got[0] == (8, 2, 3, 6, ["mit"], ["mit"])
    assert got[1] == (18, 0, None, None, [], ["mit"])
    assert got[5][1:] == (1, 2, 2, ["gpl"], ["gpl"])
    assert all(got[i][1:] == (0, None, None, [], []) for i in (2, 3, 4, 6, 7))


def test_languages_on_held_out_texts(spark):
    tails = {"en": ["thing", "tion", "ough"], "de": ["ung", "keit", "schaft"], "fr": ["eau", "eux", "oire"],
             "es": ["ción", "dad", "ñero"], "xx": ["qqa", "qqo", "qqu"]}
    rows = [(i, prose(30, [w + random.choice(t) for w in WORDS]), code)
            for i, code in enumerate(list(tails) * 40) for t in [tails[code]]]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", "en"), (902, rows[0][1], None)],
                                 "doc_id long, text string, lang string")
    model = langid.fit_languages(docs.where("doc_id % 3 != 1"))
    got = {r.doc_id: r for r in langid.predict_language(docs, model).collect()}
    assert sum(got[i].lang_pred == code for i, _, code in rows if i % 3 == 1) >= 64     # of 67
    assert (got[900].lang_pred, got[901].lang_pred, got[902].lang_pred) == ("und", "und", "en")
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == len(rows) + 3
    kept = langid.predict_language(docs, model, keep_text=True)
    assert kept.columns == [*docs.columns, "lang_pred", "score"]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: (r.text, r.lang_pred, pytest.approx(r.score, abs=1e-6)) for r in kept.collect()} == {
        i: (texts[i], r.lang_pred, r.score) for i, r in got.items()}
    with pytest.raises(ValueError):
        langid.fit_languages(docs.where("lang = 'none'"))


def test_quality_follows_the_text_and_then_the_site(spark):
    rows = [(i, prose(60) if i % 2 else prose(60).replace(" ", " | "), i % 2 == 1, f"h{i % 2}") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None, "h0"), (901, "", None, "h1"), (902, None, None, None)],
                                 "doc_id long, text string, good boolean, host string")
    model = quality.fit_quality(docs, docs.where("doc_id % 3 != 1").select("doc_id", "good"))
    got = {r.doc_id: r for r in quality.judge_quality(docs, model, F.col("host"), F.lit(None)).collect()}
    assert all(got[i].kept == good for i, _, good, _ in rows) and len(got) == 203
    assert got[900].quality < 0.5 < got[901].quality


def test_rules_measure_whole_texts(spark):
    lines = "a b c\n\na b c\n \nx # y $$\n"
    texts = [None, "", lines, prose(400), "é <|> " + prose(60), "a b c d " * 40]
    got = {r.doc_id: r for r in rules.apply_rules(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w, text = split(text), text or ""
        grams = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        often = {j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(k, k + 3)}
        full = [line for line in text.split("\n") if split(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(often))
    assert [got[i].base_failed for i in range(6)] == [True, True, True, False, False, True]
    assert got[3].kept and not got[5].kept


def test_rules_reject_texts_strewn_with_symbols(spark):
    pool = [a + b for a in WORDS for b in WORDS]
    noisy = [" ".join(w + random.choice(["***", "&&&", "%%%", "###"]) for w in prose(200, pool).split()) for _ in range(4)]
    bars = prose(200, pool).replace(" ", " | ", 60)
    texts = [*noisy, bars, *(prose(200, pool) for _ in range(60))]
    got = {r.doc_id: r for r in rules.apply_rules(table(spark, texts)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [i for i in range(len(texts)) if not got[i].kept] == [0, 1, 2, 3]


def test_letters_of_all_scripts_count():
    texts = ["aé1 ñ***", None, "漢字。", "हिन्दी §", "😀_"]
    block = next(words.blocks(pa.array(texts)))
    assert rules.count_letters(block).tolist() == [3, 0, 2, 6, 0]


def test_common_licences_are_known(spark):
    expected = {
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": ["isc"],
        "Licensed under CC BY-SA 4.0": ["cc-by-sa"], "text: CC BY 4.0.": ["cc-by"], "CC BY-NC 4.0": ["cc-by-nc"],
        "under a Creative Commons Attribution 3.0 Unported License": ["cc-by"],
        "under a Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        "the Eclipse Public License 2.0": ["epl"], "Distributed under the Boost Software License": ["boost"],
        "under the terms of the GNU Lesser General Public License": ["gpl", "lgpl"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "the public terms of 4.0 were by Mozilla": []}
    got = {r.doc_id: r.labels for r in licenses.find_licenses(table(spark, list(expected))).collect()}
    assert [got[i] for i in range(len(expected))] == list(expected.values())


def test_further_labels_are_judged_apart_from_quality(spark):
    rude = [f"{a}{b}" for a in ("zwurg", "xokk") for b in ("a", "e", "y")]          # made-up insults
    rows = [(i, prose(60) if i % 4 else prose(60, WORDS + rude * 5), i % 4 == 0) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic boolean")
    learned = docs.where("doc_id % 3 != 1")
    toxic = quality.fit_quality(docs, learned, label_column="toxic")
    good = quality.fit_quality(docs, learned.select("doc_id", F.lit(True).alias("good")))
    plain = quality.judge_quality(docs, good, F.lit("h"), F.lit(None))
    both = quality.judge_quality(docs, good, F.lit("h"), F.lit(None), further={"toxicity": toxic})
    got = {r.doc_id: r for r in both.collect()}
    assert all((got[i].toxicity > 0.5) == label for i, _, label in rows)
    assert got[900].toxicity is None and got[901].toxicity is None
    assert {r.doc_id: round(r.quality, 6) for r in plain.collect()} == {i: round(r.quality, 6) for i, r in got.items()}


def test_tokens_of_the_pipeline_are_decoded_again(spark):
    texts = ["Hello  world\n", None, "", "漢字 é😀"]
    got = corpus_pipeline.tokenised(spark, table(spark, texts), "").collect()
    assert all(r.restored for r in got) and len(got) == 4
    assert {r.doc_id: r.n_tokens > 0 for r in got} == {0: True, 1: False, 2: False, 3: True}


def test_short_items_and_items_without_spaces_are_found_inside_texts(spark):
    items = ["Vienna", "forty two", "the red kite flies", "法国的首都是哪里", "ไทย"]
    texts = ["to " + items[0] + ", then", "it is Forty-Two!", "forty and two", "see the red kite flies low", "请问法国的首都是哪里呢？",
             "法国的哪里", "ภาษาไทยง่าย", "viennas"]
    table_of_items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.find_test_items(table(spark, texts), table_of_items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (1, 1), (3, 2), (4, 3), (6, 4)]
