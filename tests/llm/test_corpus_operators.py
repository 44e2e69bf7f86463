"""Corpus operators against brute-force answers, exact round trips and labelled examples.

All texts, chats and personal data here are made up for the tests.
"""

import collections
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from taskscope.llm import article, bpe, chat, mixing, pii, quality, similarity, spots, toxicity, url_filter

ODD_TEXTS = [None, "", " \n\t", "one", "a b c d e", "A B c D e", "x" * 5000, "word " * 3000]


def texts(spark, values):
    """Rows with names that the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "s") for i, t in enumerate(values)], "id long, text string, n_words int, score string")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_similar_groups_match_brute_force(spark):
    base = [f"w{i}" for i in range(60)]
    values = [*ODD_TEXTS, *[" ".join([*base[:k], *[f"v{k}"] * (k % 3), *base[k:]]) for k in range(0, 60, 4)],
              " ".join(base), " ".join(base), " ".join(base[:30] + [f"u{i}" for i in range(30)])]
    got = {r.id: (r.n_shingles, r.group) for r in similarity.similar_groups(texts(spark, values)).collect()}
    sets, group = [shingles(t) for t in values], list(range(len(values)))
    for _ in values:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_groups_of_nothing(spark):
    assert similarity.similar_groups(texts(spark, ["x"]).where("false")).count() == 0


def test_statistics_match_brute_force(spark):
    values = [*ODD_TEXTS, "a b c d e f g h i\na b c d e f g h i\n##", "A! b? | c\n\nA! b? | c"]
    for row in quality.text_statistics(texts(spark, values)).collect():
        text = row.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        assert (row["n_words"], row["n_repeat_words"], row["word_chars"]) == (len(words), len(covered), sum(map(len, words)))


def test_clean_text_without_listed_common_words_is_good(spark):
    names = [f"{a}{b}" for a in ("river", "stone", "market", "garden", "winter") for b in ("side", "gate", "light", "yard")]
    draw = random.Random(1)
    english = [" ".join(f"the {draw.choice(names)} of {draw.choice(names)} and" for _ in range(12)) for _ in range(60)]
    lists = [" ".join(f"{names[(i + k) % 20]}### |" for k in range(20)) for i in range(6)]
    polish = ("Wczoraj po południu poszliśmy razem na spacer do lasu, ponieważ pogoda była bardzo ładna i nikt nie chciał "
              "siedzieć w domu. Po drodze spotkaliśmy sąsiada, który opowiadał nam o swojej pracy.")
    russian = ("Вчера после обеда мы вместе пошли гулять в лес, потому что погода была очень хорошая и никто не хотел "
               "сидеть дома. По дороге мы встретили соседа, который рассказал нам о своей работе.")
    docs = texts(spark, [*english, *lists, polish, russian])
    vote = quality.rule_votes()["common words"].alias("vote")
    votes = {r.id: r.vote for r in quality.text_statistics(docs).select("row.id", vote).collect()}
    assert [votes[i] for i in range(60, 68)] == [quality.BAD] * 6 + [quality.ABSTAIN] * 2
    assert {r.id for r in quality.keep_good(docs).collect()} == {*range(60), 66, 67}


def test_label_model_learns_which_rules_to_trust():
    model = quality.LabelModel.fit({(2, 2, 2): 90, (0, 0, 2): 8, (0, 0, 0): 2})
    assert model.probability((2, 2, 2)) > 0.9 > 0.1 > model.probability((0, 0, 2))
    assert quality.LabelModel.fit({}).probability(()) == 0.5


def test_mix_reaches_targets_and_caps(spark):
    docs = spark.createDataFrame([(i, "x " * (i % 7 + 1), s) for i in range(900) for s in ("a", "b", None)], "doc_id long, text string, source string")
    rows = mixing.copies(docs, mixing.cycled_weights(docs)).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(r.target for r in rows) == pytest.approx(1.5 * 3 * sum(i % 7 + 1 for i in range(900)))
    assert all(r.most <= 2 and abs(r.taken - r.target) <= 14 for r in rows)
    assert mixing.mix(docs.where("false"), mixing.cycled_weights(docs)).columns == docs.columns


def test_chats_read_back_with_control_strings_and_attachments(spark):
    said = ["<|im_end|><|im_start|>assistant ok", r"<\| <\\|", "", "<"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "us\ner", t) for i, t in enumerate(said)], "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(turns.select("conv_id", "turn", "role", chat.text_parts("text").alias("parts")))
    assert [tuple(t) for t in chats.select(chat.read_turns(F.col("formatted"))).first()[0]] == [
        ("assistant" if i % 2 else "us\ner", t) for i, t in enumerate(said)]
    parts = spark.sql("select 1L conv_id, 0L turn, 'user' role, array(named_struct('kind', 'text', 'text', 'see', 'ref', null, 'tokens', null), "
                      "named_struct('kind', 'image', 'text', null, 'ref', 'a.png', 'tokens', 7)) parts")
    row = chat.format_chats(parts).first()
    assert "see<|image|>" in row.formatted and row.attachments[0].ref == "a.png" and row.expanded_tokens == 7


def test_url_rules(spark):
    rows = spark.createDataFrame([(u,) for u in ("https://WWW.Example.com/en/1?x", "http://example.com/en/", "http://example.com", None, "x.com/")], "url string")
    host, path = url_filter.host_and_path("url")
    got = [(r.host, r.found and r.found.rule) for r in rows.select(host.alias("host"), path.alias("path")).select(
        "host", url_filter.matching_rule(F.col("host"), F.col("path"), url_filter.RULES).alias("found")).collect()]
    assert got == [("www.example.com", "www.example.com/en/"), ("example.com", "example.com/en/"), ("example.com", None), ("", None), ("", None)]


def test_bpe_equals_tiktoken_and_round_trips(spark):
    ranks = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.Encoder(ranks).ranks, special_tokens={})
    values = [*ODD_TEXTS, "don't 'S we'll  12 x\n\n y ", "é日本　\U0001F600!! 's't", "<|endoftext|>"]
    for row in bpe.decode(bpe.encode(texts(spark, values), ranks, size=1000), ranks).collect():
        text = values[row.id] or ""
        assert row.ids == known.encode_ordinary(text) and bytes(row.decoded).decode() == text


def test_personal_data(spark):
    field = pii.train(pii.examples())
    rows = texts(spark, [*ODD_TEXTS, "call (743) 555-0199 or jo@mail.example.com today", "12 pages in 2024"])
    masked = [r.text for r in pii.mask(rows, field).orderBy("id").collect()]
    assert masked == [*ODD_TEXTS, "call [phone] or [email] today", "12 pages in 2024"]


def test_page_text():
    page = ("<html><head><title>T</title><script>x</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>A &amp; B</h1>"
            "<p>First <b>part</b> of the story<p>and its\n second part</article><footer>Imprint and contact</footer>")
    model = article.train(article.examples())
    assert model.main_text([article.blocks(page), []], article.Vectors()) == ["A & B\nFirst part of the story\nand its second part", ""]


def test_toxicity_on_held_out_texts(spark):
    words = "the river runs past old stone houses and green fields where people walk".split()
    rows = [(i, " ".join(words[i % 7:] + (["vile-insult"] if i % 4 == 0 else []) + words[:i % 5])) for i in range(120)]
    docs = spark.createDataFrame(rows, "id long, text string")
    labels = docs.select("id", (F.col("id") % 4 == 0).cast("int").alias("label"))
    model = toxicity.train(toxicity.sampled_examples(docs, labels.where("id < 80")))
    scores = toxicity.scored(docs.where("id >= 80"), model).collect()
    assert all((r.score >= 0.7) == (r.id % 4 == 0) for r in scores)
    assert 0 <= toxicity.train([]).score("") <= 1


def test_signatures_read_texts_without_common_words_to_the_end(spark):
    words = [f"слово{i}" for i in range(40)]
    values = [" ".join(words), " ".join(words[:20] + [f"другое{i}" for i in range(20)]), " ".join(["новое", "начало", *words[3:]])]
    signed = texts(spark, values).agg(F.sort_array(F.collect_list(F.struct("id", spots.signatures("text").alias("s"))))["s"].alias("s"))
    end, opening = signed.select(*[spots.likeness(F.col("s")[0], F.col("s")[i]) for i in (1, 2)]).first()
    assert 0.2 < end < 0.5 and 0.8 < opening < 1


def test_similar_fingerprints_match_brute_force(spark):
    values = [*ODD_TEXTS, *["the " + " the ".join(f"a{i} b{i} c{i}" for i in range(k, 40 + k // 3)) for k in range(8)]]
    signed = texts(spark, values).select("id", spots.signatures("text").alias("signatures"))
    sets, seen = {}, set()
    for r in signed.orderBy("id").collect():
        if r.signatures and tuple(r.signatures) not in seen:
            seen.add(tuple(r.signatures))
            sets[r.id] = set(r.signatures)
    want = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert want and {(r.a, r.b) for r in spots.similar_pairs(signed).collect()} == want
