"""Text operators on small made-up rows, odd ones included."""

import collections
import functools
import hashlib
import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import bpe, language, licenses, mixing, near_text, repeats, suffix_tree, surrogates
from ledgerlake.llm.components import component_labels
from ledgerlake.llm.text import utf8

DDL = "doc_id bigint, text string, lang string, source string, score string"
BASE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, "the cat and the dog sat on the mat with the hat", "en", "a", "x"),
    (2, "der hund und die katze sind auf der matte mit dem hut", "de", "b", None),
    (3, None, None, None, None),
    (4, "", "en", "a", None),
    (5, "12 -- 34 !!", "en", "a", None),
    (6, BASE, "en", "b", None),
    (7, BASE, "en", "b", None),
    (8, BASE + " more", "en", None, None),
    (9, "x" * 30_000 + " the end", "en", "c", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DDL)


def test_languages(docs):
    model = language.learn_languages(docs.where("doc_id < 3"))
    unseen = docs.sparkSession.createDataFrame([(20, "die katze und der hund", "", "", "")], DDL)
    got = {r.doc_id: r for r in language.identify_languages(docs.union(unseen), model).collect()}
    assert got[20].lang_pred == "de" and got[1].lang_pred == "en"
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (3, 4, 5))
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = language.learn_languages(docs.where("false"))
    assert language.identify_languages(docs, empty).where("lang_pred <> 'und'").count() == 0


def test_texts_of_any_length_are_parsed_in_one_run():
    draw = random.Random(1)
    words = {"a": ["the", "cat", "sat", "aaa"], "b": ["der", "hund", "lief", "aab"]}
    model = language.LanguageModel.of({k: [" ".join(draw.choices(v, k=900))] for k, v in words.items()})
    texts = ["", "a" * 5000, "ab" * 3000, *(" ".join(draw.choices([*words["a"], *words["b"], "zz"], k=k)) for k in range(1, 900, 60))]
    data, starts = utf8(pa.array(texts))
    costs = model.costs(data, starts)
    for i, text in enumerate(texts):
        for j, (table, bits) in enumerate(zip(model.tables, model.phrase_bits, strict=True)):
            state, phrases = 0, 1
            for symbol in model.symbols[list(text.encode())]:
                step = int(table[state + symbol])
                state, phrases = step >> 1, phrases + (step & 1)
            assert costs[i, j] == phrases * bits


def test_suffix_automaton_accepts_exactly_the_substrings():
    moves = language.suffix_automaton(b"abcbc")

    def accepts(text):
        state = 0
        for c in text:
            state = moves[state].get(c)
            if state is None:
                return False
        return True

    for text in (b"abcbc", b"bcb", b"cbc", b"bc", b""):
        assert accepts(text)
    for text in (b"ac", b"bb", b"abcbcb"):
        assert not accepts(text)


def test_repeats_match_brute_force(spark, docs):
    rng = np.random.default_rng(7)
    pool = ["".join(rng.choice(list("abé \n"), 70)) for _ in range(6)]
    rows = [(100 + i, "".join(rng.choice(pool, 4)) + "abc"[i % 3] * i, "", "", "") for i in range(40)]
    all_rows = spark.createDataFrame(rows, DDL).union(docs)
    got = {r.doc_id: r for r in repeats.remove_repeats(all_rows).collect()}
    seen = {}
    for doc_id, text, *_ in sorted(rows + ROWS, key=lambda r: r[0]):
        data = (text or "").encode()
        covered = [False] * len(data)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i : i + 50], doc_id) < doc_id:
                covered[i : i + 50] = [True] * 50
        kept = bytes(c for c, out in zip(data, covered, strict=True) if not out)
        assert got[doc_id].n_bytes == len(data) and bytes(got[doc_id].kept) == kept
        assert sum(x.bytes for x in got[doc_id].removed) == sum(covered)
    assert repeats.remove_repeats(docs.where("false")).count() == 0


def test_maximal_repeats_report_all_occurrences():
    texts = [b"xbananas", b"ybanana", b"zbanan"]
    rows = np.zeros((3, 8), np.uint8)
    for i, text in enumerate(texts):
        rows[i, : len(text)] = list(text)
    groups, text, offset = repeats.maximal_repeats(rows, np.array([8, 7, 6]), 5)
    found = {
        (texts[text[a]][offset[a] : offset[a] + n], tuple(sorted(text[a : b + 1].tolist())))
        for n, a, b in groups.tolist()
    }
    assert found == {(b"banan", (0, 1, 2)), (b"banana", (0, 1))}


def test_licenses(spark):
    rows = [
        (1, "CC BY. cc-by! All rights reserved"), (2, "GNU General Public License"), (3, None), (4, ""),
        (5, "note: released under the old mit license, thanks"), (6, "general license public"), (7, "cc"),
    ]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert list(got[1].phrase_starts) == [0, 2, 4] and list(got[1].phrase_labels) == ["cc-by", "reserved"]
    assert list(got[2].phrase_starts) == [1] and got[2].n_words == 4
    assert got[3].n_words == got[4].n_words == 0 and not got[3].phrase_starts
    assert {x.label for x in got[5].notices} == {"mit"}
    assert not got[6].phrase_starts and got[7].n_words == 1


def test_surrogates_keep_form_and_identity(spark):
    # all names, numbers and keys are made up for the test
    rows = [
        (1, "Mail ann@example.com or ANN@EXAMPLE.COM, call +1 (415) 555-0100."),
        (2, "Card 4111 1111 1111 1111, host 10.0.0.7, Mrs. Anna Schmidt, token = \"0123456789abcdef0123\""),
        (3, "Nothing private, version 2.0 of 1999."), (4, None), (5, ""), (6, "ann@example.com"),
    ]
    cleaned = surrogates.replace_private_data(spark.createDataFrame(rows, "doc_id bigint, text string"), "test key")
    got = {r.doc_id: r for r in cleaned.collect()}
    mails = [x.surrogate for x in got[1].entities if x.kind == "email"]
    assert mails[0].upper() == mails[1] and mails[0] == got[6].text != "ann@example.com"
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", got[1].text)
    by_kind = {x.kind: x.surrogate for x in got[2].entities}
    assert set(by_kind) == {"card", "ip", "name", "secret"}
    assert surrogates.has_check_digit(by_kind["card"]) and by_kind["card"] != "4111 1111 1111 1111"
    assert by_kind["name"].split()[0].lower() in surrogates.FEMALE_NAMES and "Schmidt" not in got[2].text
    assert [got[i].text for i in (3, 4, 5)] == [rows[2][1], None, ""]
    assert all(got[2].text[x.start :].startswith(x.surrogate) for x in got[2].entities)
    assert surrogates.surrogate_collisions(cleaned).count() == 0
    order = [surrogates.permute(i, 10, 7, b"k", "") for i in range(70)]
    assert sorted(order) == list(range(70)) and all(i != x for i, x in enumerate(order))


def test_secrets_are_found_in_any_case():
    # all secrets are made up for the test
    digits = "0123456789abcdef" * 2
    for text in (f'token = "{digits}"', "Password: hunter2hunter2", "api_key=Zx81-Zx82-Zx83", f"see {digits} there"):
        found = []
        for variant in (text, text.upper()):
            ((kind, start, end),) = surrogates.entities(variant)
            other = surrogates.surrogate(kind, variant[start:end], b"test key")
            assert kind in ("secret", "key") and other.lower() != variant[start:end].lower()
            found.append(other)
        assert found[1] == found[0].upper()


def test_names_keep_their_surrogate_throughout_a_text(spark):
    # all names are made up for the test
    rows = [
        (1, "Schmidt rang. Mrs. Anna Schmidt called. Schmidt said: ANNA SCHMIDT, Schmidts Haus, Schmidthausen"),
        (2, "Ms Emma and Ms Emma Brown"), (3, "Schmidt alone is a word"), (4, "Herr Martin, Herr Hans Martin"),
    ]
    cleaned = surrogates.replace_private_data(spark.createDataFrame(rows, "doc_id bigint, text string"), "test key")
    got = {r.doc_id: r.text for r in cleaned.collect()}
    first, last = re.search(r"Mrs\. (\w+) (\w+) called", got[1]).groups()
    assert first.lower() in surrogates.FEMALE_NAMES and first != "Anna" and last != "Schmidt"
    assert got[1] == (
        f"{last} rang. Mrs. {first} {last} called. {last} said: {first.upper()} {last.upper()}, {last}s Haus, Schmidthausen"
    )
    emma, again = re.fullmatch(r"Ms (\w+) and Ms (\w+) \w+", got[2]).groups()
    assert emma == again != "Emma" and emma.lower() in surrogates.FEMALE_NAMES
    assert got[3] == rows[2][1]
    martin, again = re.fullmatch(r"Herr (\w+), Herr \w+ (\w+)", got[4]).groups()
    assert martin == again != "Martin"
    assert surrogates.surrogate_collisions(cleaned).count() == 0


def cleaned_text(text, key=b"test key"):
    parts, at = [], 0
    for kind, start, end in surrogates.entities(text):
        parts += [text[at:start], surrogates.surrogate(kind, text[start:end], key)]
        at = end
    return "".join([*parts, text[at:]])


def test_names_are_found_in_every_script_and_with_any_title():
    # all names are made up for the test
    for before, name, after in (
        ("Mr. ", "王伟", " called"), ("我叫", "王小明", "。"), ("Dr. ", "Anna Schmidt", ""), ("My name is ", "Anna Schmidt", "."),
        ("Frau Dr. ", "Müller", " über alles"), ("Pan ", "Łukasz Żółć", " i"), ("Señora ", "Muñoz", ", y de la casa"),
        ("so ", "Anna Schmidt", " kam"), ("Mr. ", "Иван Петров", ""),
    ):
        got = cleaned_text(before + name + after)
        assert got.startswith(before) and got.endswith(after)
        other = got[len(before) : len(got) - len(after)]
        assert len(other.split()) == len(name.split())
        assert not set(other.split()) & set(name.split())
        assert [c.isupper() for c in other.split()[-1]] == [c.isupper() for c in name.split()[-1]]
    two_letters = [a + b for a in "ABCDEFG" for b in "abcdefghijklmnopqrstuvwxyzß"]
    others = [surrogates.surrogate("name", x, b"test key") for x in two_letters]
    assert len(set(others)) == len(others) and all(x != y for x, y in zip(others, two_letters, strict=True))
    assert cleaned_text("Herr über, Anna went, Frau Dr. ") == "Herr über, Anna went, Frau Dr. "


def test_bank_accounts_keep_valid_check_digits():
    # the published example of an account, and the same with a wrong digit
    for account, valid in (("DE89 3704 0044 0532 0130 00", True), ("DE88 3704 0044 0532 0130 00", False)):
        other = cleaned_text(account).replace(" ", "")
        digits = "".join(str(int(c, 36)) for c in other[4:] + other[:4])
        assert other[:2] == "DE" and other[4:] != account.replace(" ", "")[4:]
        assert (int(digits) % 97 == 1) == valid


@pytest.mark.parametrize("text", ["x" * 1_000_000, "a." * 500_000, "token=" + "z" * 200_000, "Mr. " * 100_000])
def test_detection_takes_time_in_proportion_to_the_text(text):
    start = time.process_time()
    cleaned_text(text)
    # a search that starts again at every character would take hours
    assert time.process_time() - start < 20


def test_tokens_round_trip_and_offsets(docs):
    vocabulary = bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    extra = docs.sparkSession.createDataFrame([(30, "  a  b \n\n c d 漢字 🙂 it's\t", "", "", ""), (31, " x ", "", "", "")], DDL)
    coded = bpe.decode_tokens(bpe.encode_texts(docs.union(extra), vocabulary, offsets=True), vocabulary)
    at_once = bpe.encode_and_decode(docs.union(extra), vocabulary).select("doc_id", "tokens", "decoded")
    assert at_once.exceptAll(coded.select(at_once.columns)).count() == 0
    for row in coded.collect():
        text = row.text or ""
        assert bytes(row.decoded).decode() == text
        assert len(row.tokens) == len(row.token_starts) and list(row.token_starts) == sorted(row.token_starts)
        if text:
            assert row.token_starts[0] == 0 and row.token_starts[-1] < len(text)


def test_scores(docs):
    got = {r.doc_id: r for r in suffix_tree.score_texts(docs, docs.doc_id % 2 == 1).collect()}
    training = [(r[1] or "").split() for r in ROWS if r[0] % 2]
    counts = collections.Counter(w for words in training for w in words)
    total = sum(counts.values()) + len(training)
    mass = total + 0.1 * (len(counts) + 2)
    for doc_id, text, *_ in ROWS:
        words = (text or "").split()
        base = sum(math.log10((counts[w] + 0.1) / mass) for w in words) + math.log10((len(training) + 0.1) / mass)
        row = got[doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(words) + 1, total)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(tree_score(text, [r[1] for r in ROWS if r[0] % 2]), rel=1e-5)


def tree_score(text, training):
    """The suffix tree's score of a text, one byte and one context after the other."""

    def places(text):
        words = (text or "").lower().encode().split()
        spelled = b"".join(w + b" " for w in words) + b"\n"
        before = b"\0" * suffix_tree.DEPTH + b"\n"
        return [((before + spelled[:i])[-suffix_tree.DEPTH :], x) for i, x in enumerate(spelled)]

    following = collections.defaultdict(collections.Counter)
    for context, symbol in (x for text in training for x in places(text)):
        for size in range(suffix_tree.DEPTH + 1):
            following[context[len(context) - size :]][symbol] += 1

    @functools.cache
    def probability(context, symbol):
        shorter = (lambda x: probability(context[1:], x)) if context else (lambda x: 1 / 256)
        own = following[context]
        total = own.total()
        if sum(n * math.log2(n / total / shorter(x)) for x, n in own.items()) < suffix_tree.LEAST_GAIN:
            return shorter(symbol)
        return (own[symbol] + len(own) * shorter(symbol)) / (total + len(own))

    return sum(math.log10(probability(*place)) for place in places(text))


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 3}" if i % 50 else None, "w " * (i % 17)) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    mixed = [r.asDict() for r in mixing.mix_sources(frame).collect()]
    assert len(mixed) == len(rows)
    taken, target = collections.Counter(), {}
    for r in mixed:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in mixed))
    assert mixing.mix_sources(frame.where("false")).count() == 0


def test_near_duplicates(docs):
    got = {r.doc_id: r for r in near_text.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in (6, 7, 8)] == [6, 6, 6]
    assert [got[i].n_shingles for i in (3, 4, 5, 6, 9)] == [0, 0, 1, 56, 1]
    assert all(got[i].kept for i in (1, 2, 3, 4, 5, 6, 9)) and not got[7].kept
    assert near_text.near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_few_near_duplicates_escape_the_sketches(percent):
    limit, share = near_text.Limit(percent), percent / 100
    n = limit.registers
    bands_differ = (1 - share**near_text.BAND) ** limit.bands
    below = sum(math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(math.ceil(limit.least_estimate * n)))
    assert below < bands_differ <= 1e-5


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    common, one, other = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (900, 50, 50))
    sets = [np.concatenate([common, one]), np.concatenate([common, other])]
    sketch = near_text.registers(np.concatenate(sets), np.array([0, 950]))
    union = near_text.registers(np.concatenate([common, one, other]), np.array([0]))
    assert np.array_equal(np.maximum(*sketch), union[0])
    size = np.array([950])
    assert near_text.estimate_similarity(sketch[:1], sketch[1:], size, size)[0] == pytest.approx(0.9, abs=0.15)


def test_component_labels():
    label = component_labels(7, np.array([5, 4, 1]), np.array([4, 1, 6]))
    assert label.tolist() == [0, 1, 2, 3, 1, 1, 1]
