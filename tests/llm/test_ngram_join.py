import random
import re
import time

from tablewright.llm import ngram_join


def by_hand(docs, percent=85, size=4):
    sets = []
    for _, text in docs:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))})
    root, links = list(range(len(docs))), [0] * len(docs)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for (key, _), r in zip(docs, root):
        if key is not None:
            least[r] = min(key, least.get(r, key))
    return sorted(((k, len(s), least.get(r), n) for (k, _), s, r, n in zip(docs, sets, root, links)), key=str)


def made_up_corpus(seed, count):
    """Random texts, copies, and copies with a few words changed."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.7:
            words = rng.choice(texts[-12:]).split()
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                if words:
                    words[rng.randrange(len(words))] = f"New{rng.randrange(99)}"
        else:
            words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([1, 3, 5, 9, 20, 60, 150, 400]))]
        texts.append(" ".join(words))
    return texts


def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = made_up_corpus(1, 500) + [None, "", " \t\n", "One two", "one TWO", "É a b c", "é a b c", "a b", "a b a b a b a b"]
    docs = [(900 - i, t) for i, t in enumerate(texts)] + [(900, texts[0]), (900, texts[40]), (None, texts[0]), (None, "alone here")]
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, Component_Id int")
    expected = by_hand(docs)
    assert sorted((tuple(r) for r in ngram_join.similar_documents(frame).collect()), key=str) == expected
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", 3)  # clusters in many blocks
    assert sorted((tuple(r) for r in ngram_join.similar_documents(frame).collect()), key=str) == expected
    assert ngram_join.similar_documents(frame.limit(0)).count() == 0


def test_other_shingles_and_thresholds(spark):
    docs = list(enumerate(made_up_corpus(2, 300)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = ngram_join.similar_documents(frame, shingle_words=5, percent=80)
    assert sorted((tuple(r) for r in got.collect()), key=str) == by_hand(docs, 80, 5)


def test_shuffle_files_go_with_the_step_that_needed_them(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in re.findall(r"shuffle_\d+", files)}

    before = shuffled()
    found = ngram_join.similar_documents(spark.createDataFrame(enumerate(made_up_corpus(5, 60)), "doc_id long, text string"))
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
    assert found.count() == found.count() == 60
