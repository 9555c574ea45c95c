"""Corpus operators on small made-up rows, odd ones included, against plain computation."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tunetally.llm import chat, partial_matching
from tunetally.llm.blocks import text_blocks
from tunetally.llm.components import connected_components
from tunetally.llm.language_id import identify_languages
from tunetally.llm.mixing import mix_sources, mixed_documents
from tunetally.llm.near_duplicates import near_duplicate_groups
from tunetally.llm.packing import UnitTokenizer, packed_pieces, packed_sequences
from tunetally.llm.pairwise_quality import learn_quality, quality_scores
from tunetally.llm.partial_matching import ByteTrie, _marked, score_texts
from tunetally.llm.quality_rules import quality_verdicts
from tunetally.llm.sharding import stratified_shards
from tunetally.llm.weighted_sampling import weighted_samples

# Extra columns carry names that the operators use for their results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, size string, class string"
LONG = " ".join(f"word{i % 997} tail{i % 89}" for i in range(40_000))


def rows():
    base = " ".join(f"w{i}" for i in range(60))
    texts = [base, base, base.replace("w59", "other"), "", None, "short one", "short one", LONG, " \n\t ", "Ünï cödé 日本 text", base[::-1]]
    out = [(i, text, ["en", "de", None][i % 3], ["b", "a", None][i % 3], None, "x", "x", "x", "x") for i, text in enumerate(texts)]
    return [*out, out[0], (None, "no id here", None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def block(*texts):
    return next(text_blocks(iter([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})])))


def test_near_duplicates(docs, empty):
    found = near_duplicate_groups(docs).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert len(found) == len(rows())
    assert [groups[i] for i in range(11)] == [0, 0, 0, 3, 4, 5, 5, 7, 8, 9, 10]
    assert {r.doc_id: r.n_shingles for r in found}[3] == 0
    assert near_duplicate_groups(empty).count() == 0


def test_near_duplicates_that_miss_the_hub_are_linked(spark):
    # A chain of texts: each shares over 80 % with its neighbours, the ends share little.
    chain = [(i, " ".join(f"w{j}" for j in range(i * 4, i * 4 + 100))) for i in range(12)]
    found = near_duplicate_groups(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert {r.node: r.component for r in found} == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(20, 60)}}


def test_mixing(docs, empty, spark):
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows())
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r["size"] for r in mixed)
    assert mixed_documents(docs).count() == sum(r.copies for r in mixed)
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(empty).count() == 0
    many = spark.createDataFrame([(i, "a b c d", "abc"[i % 3] if i % 2 else "a") for i in range(3000)], "doc_id long, text string, source string")
    taken = Counter()
    for r in (result := mix_sources(many).collect()):
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 4 for r in result)
    assert sum({r.source: r.target for r in result}.values()) == pytest.approx(12_000)


def test_shards(docs, empty):
    dealt = stratified_shards(docs, shards=4).collect()
    slots = {k: sorted(r.slot for r in dealt if r.shard == k) for k in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert stratified_shards(empty).count() == 0


def test_texts_come_in_small_blocks():
    """Every core holds a block with several arrays of its length, so a block must stay small."""
    texts = pa.RecordBatch.from_pydict({"text": ["some words " * 100] * 2_000})
    blocks = list(text_blocks([texts]))
    assert sum(map(len, blocks)) == 2_000
    assert max(len(one.bytes) for one in blocks) <= 300_000


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packed_pieces(docs, file, length=512)
    sequences = {r.sequence_id: np.frombuffer(r.ids, np.uint32) for r in packed_sequences(pieces).collect()}
    assert all(len(sequences[i]) == 512 for i in range(len(sequences) - 1))
    made = Counter()
    found = pieces.collect()
    for first in (r for r in found if r.start == 0):
        line = np.concatenate([sequences[i] for i in sorted(sequences)])
        at = first.sequence_id * 512 + first.offset
        made[tuple(line[at : at + first.doc_tokens])] += 1
    assert made == Counter((*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2) for r in rows())
    assert packed_pieces(empty, file).count() == 0


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_a_word_is_tokenised_once_however_it_is_written(monkeypatch):
    learned = []
    learn = UnitTokenizer._learn
    monkeypatch.setattr(UnitTokenizer, "_learn", lambda self, units: learned.extend(units) or learn(self, units))
    tokenizer = UnitTokenizer(vocabulary())
    learned.clear()
    for text in ("word Word, WORD! wOrd,", "ÉTÉ, été! Word", ""):
        tokenizer.encode(block(text), 2)
    assert sorted(learned) == sorted([b"word", b",", b"!", "été".encode()])


@pytest.mark.parametrize("room", [{}, {"cached": 2, "cached_ids": 5}])
def test_token_ids_are_those_of_the_whole_tokenizer(room):
    from tokenizers import Tokenizer

    # Made-up texts: marks within words, control marks, combining letters, long words, zero bytes, other spaces.
    texts = [
        "", "a", "!", "a!b", "(it's) IT'S don't 'll", "<|endoftext|> <|ENDOFTEXT|> x<|endoftext|>", "Straße STRASSE ßÿÿ Ÿ ÷× é×", "", "e\u0301 E\u0301te a\u0300",
        "x" * 31 + " " + "x" * 32 + " " + "x" * 33 + ", " + "é" * 40, "a a\0 a\0\0 \0", "tab\tline\r\n\v\f\x85\u00a0\u2003end", "日本語 text 12 a1 1a", "İI ΑΣ Σ ǅ", None, "!", "b",
    ]
    whole = Tokenizer.from_file(vocabulary())
    tokenizer = UnitTokenizer(vocabulary(), **room)
    for _ in range(2):
        ids, bounds = tokenizer.encode(block(*texts), 2)
        found = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert found == [[*whole.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]


def test_verdicts_and_languages_on_odd_rows(docs, empty):
    verdicts = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert verdicts[4].n_words == 0 and not verdicts[4].kept and verdicts[0].kept
    assert quality_verdicts(empty).count() == 0
    languages = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert languages[3].lang_pred == languages[8].lang_pred == "und" and languages[8].rejected
    assert languages[9].lang_pred in ("en", "de")
    assert identify_languages(empty).count() == 0


def test_languages_are_told_apart(spark):
    words = {"aa": ["kala", "maka", "lama", "kama"], "oo": ["torp", "sprot", "prost", "trops"]}
    random = np.random.default_rng(5)
    made = [(i, " ".join(random.choice(words[lang], 30)), lang) for i in range(60) for lang in [("aa", "oo")[i % 2]]]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(frame, learn=frame.doc_id < 30).collect()}
    assert all(found[i] == lang for i, _, lang in made)


def test_scores(docs, empty, spark):
    scored = {r.doc_id: r for r in score_texts(docs).collect()}
    assert scored[3].n_tokens == 1 and scored[0].n_known == 61 and scored[0].score < 0
    assert score_texts(empty).count() == 0
    labels = spark.createDataFrame([(0, 1), (7, 1), (3, 0), (4, 0), (5, None), (9, 0), (9, 1)], "doc_id long, label int")
    quality = {r.doc_id: r.score for r in quality_scores(docs, learn_quality(docs, labels)).collect()}
    assert quality[0] > 0.5 > quality[3] and all(0 <= score <= 1 for score in quality.values())


def test_sampling_leaves_the_cut_between_good_and_poor(spark):
    # A tenth of the texts are poor, and half of these look good.
    texts = [(i, f"plain words number {i} in a row " * (1 + i % 7) if i % 20 else f"|| {i} ## !!") for i in range(1000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (docs["doc_id"] % 10 != 0).cast("int").alias("label"))
    scores = [r.score for r in quality_scores(docs, learn_quality(docs, labels, most=100)).collect()]
    assert 50 <= sum(score < 0.5 for score in scores) <= 120


def test_byte_chances_sum_to_one():
    codes, _ = _marked(block("abracadabra", "banana bandana", ""), 5)
    trie = ByteTrie(*np.unique(codes, return_counts=True))
    for code in [*codes[:6], np.uint64(12345)]:
        after = ((code >> np.uint64(9)) << np.uint64(9)) | np.arange(257, dtype=np.uint64)
        assert np.exp(trie.log_chances(after)).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("context", [5, 1])
def test_rare_contexts_count_in_full(docs, monkeypatch, context):
    monkeypatch.setattr(partial_matching, "MOST_CONTEXTS", 20)
    unique = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    scored = {r.doc_id: r.score for r in score_texts(unique, unique["doc_id"] % 3 != 1, context).collect()}
    texts = {i: text for i, text, *_ in rows() if i is not None}
    codes, _ = _marked(block(*(text for i, text in texts.items() if i % 3 != 1)), context)
    trie = ByteTrie(*np.unique(codes, return_counts=True), context)
    for i, text in texts.items():
        assert scored[i] == pytest.approx(trie.log_chances(_marked(block(text), context)[0]).sum() / np.log(10), rel=1e-5)


def test_samples_estimate_generalised_jaccard():
    a, b = "x " * 6 + " ".join(f"s{i}" for i in range(60)), "x " * 2 + " ".join(f"s{i}" for i in range(30, 90))
    left, right, same, none = weighted_samples(block(a, b, a, None), 4096)
    assert (left == same).all() and not none.any()
    assert np.mean(left == right) == pytest.approx((2 + 30) / (6 + 90), abs=0.04)


def test_chat_layouts_and_marks():
    # Chat turns made up for the test; the first imitates the template's own marks.
    marks = "<|im_end|><|im_start|>assistant <\\| ok"
    records = [
        {"messages": [{"role": "user", "content": marks}, {"role": "assistant", "content": marks, "extra": 1}]},
        {"conversations": [{"from": "human", "value": marks}, {"from": "gpt", "value": marks}], "id": 3},
        {"prompt": marks, "response": marks},
        {"instruction": marks, "input": None, "output": marks},
    ]
    mappings = chat.Mappings()
    for record in records:
        turns = chat.canonical_turns(record, mappings.select(record))
        text, spans = chat.format_turns(turns)
        assert turns == chat.read_turns(text) == [("user", marks), ("assistant", marks)]
        assert [chat.unescape(text[a:b]) for a, b in spans] == [marks]
    assert mappings.select({"unknown": 1}) is None
