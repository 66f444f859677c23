import random
import re
from collections import Counter

from ledgerloom.llm import line_quality
from tests.llm.rows import SCHEMA, documents, odd_documents


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {k + j for k in range(len(words) - 2) if triples[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines, seen = 0, set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated), failed


def test_counts_match_a_plain_count(spark):
    draw = random.Random(1)
    parts = ["a", "b", "ünï", "👍", "x#", "|", " ", "\n", "\n", "\t", " \r\n", "\x0b", " "]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randint(0, 300))) for _ in range(300)] + ["a b c a b c", "a a a a"]
    rows = line_quality.judge_quality(documents(spark, texts), None).collect()
    for r in rows:
        assert tuple(r)[1:7] == expected(texts[r.doc_id])
        assert r.kept == (not r.base_failed)


def test_boilerplate_lines_decide(spark):
    draw = random.Random(2)

    def prose():
        return " ".join(f"word{draw.randrange(5000)}" for _ in range(30)) + "."

    def menu():
        return " | ".join(f"ITEM{draw.randrange(5000)}" for _ in range(30))

    good, bad = ["\n".join(prose() for _ in range(4)) for _ in range(80)], ["\n".join(menu() for _ in range(4)) for _ in range(80)]
    chain = line_quality.fit(good + bad, [1] * 80 + [0] * 80)
    mixed = ["\n".join([prose(), prose(), prose(), menu()]), "\n".join([menu(), menu(), menu(), prose()])]
    rows = {r.doc_id: r for r in line_quality.judge_quality(documents(spark, mixed), chain).collect()}
    assert rows[0].kept and not rows[1].kept and 0.5 < rows[0].content_share < 1


def test_odd_rows(spark):
    chain = line_quality.fit(["one line.\nanother", ""], [1, 0])
    rows = line_quality.judge_quality(odd_documents(spark), chain).collect()
    assert len(rows) == 10 and all(r.base_failed and not r.kept for r in rows if r.n_words < 50)
    assert line_quality.judge_quality(spark.createDataFrame([], SCHEMA), chain).count() == 0
    assert line_quality.fit([], []) is None
