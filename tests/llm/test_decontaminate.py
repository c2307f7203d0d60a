import re

from tablewright.llm import decontaminate

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def by_hand(docs, items):
    out = []
    for _, text in docs:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            w = words(item)
            n = min(len(w), decontaminate.WINDOW_WORDS)
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j:j + n] == w[i:i + n]:
                        hit |= set(range(j, j + n))
                        names |= {str(name)} if name is not None else set()
        out.append((len(own), sorted(hit), sorted(names)))
    return out


def test_passages_equal_a_search_by_hand(spark, monkeypatch):
    long = " ".join(f"w{i}" for i in range(30))
    items = [(1, "One two, three! four five six seven eight nine ten eleven"), (2, "short Änswer"), (2, "short Änswer"),
             (None, "no id here"), (4, None), (5, ""), (10, "?!"), (11, long), (3, "alone")]
    docs = [(1, "x one TWO three four five six seven eight nine ten eleven y"), (2, "a SHORT Änswer. short änswer"),
            (3, None), (4, ""), (5, "no id here"), (5, "no id here"), (None, "w3 " + long + " " + long), (7, "alone"),
            (8, "two three four five six seven eight nine ten"), (9, "one two three four five six seven eight nine ten")]
    frame = spark.createDataFrame([(*d, "z") for d in docs], "doc_id long, text string, N_Words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(by_hand(docs, items))
    for size in (1 << 24, 600):  # in one part and in several
        monkeypatch.setattr(decontaminate, "PART_BYTES", size)
        found = decontaminate.find_passages(frame, bench)
        assert sorted((r.n_words, r.found_words, r.found_items) for r in found.collect()) == expected
    cleaned = {r.doc_id: r.clean_text for r in decontaminate.remove_passages(found).collect()}
    assert cleaned[1] == "x  y" and cleaned[2] == "a . short änswer" and cleaned[4] == ""
    assert sorted(r.doc_id for r in decontaminate.remove_documents(found).collect()) == [3, 4, 8]
    assert decontaminate.find_passages(frame, bench.limit(0)).where("size(found_words) > 0").count() == 0
    assert decontaminate.find_passages(frame.limit(0), bench).count() == 0
