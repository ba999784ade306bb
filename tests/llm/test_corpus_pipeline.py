"""Each stage of the corpus pipeline on odd rows, with columns named like those of its operators."""

import random
import tempfile

import corpus_pipeline

NAMES = ["score", "lang_pred", "n_lines", "dropped_lines", "kept", "component_id", "leaks", "others"]


def test_stages_keep_clean_documents_and_their_columns(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["river", "stone", "light", "garden", "winter", "letter"]) + str(rng.randrange(999)) for _ in range(n))
    leaked, base = text(20), tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    clean = {i: text(60) for i in range(1, 9)}
    near = clean[1].split()
    near[30] = "changed"
    line = "This line stands in two documents, word for word."
    rows = {**clean, 20: None, 21: "", 22: "?! 12", 23: " ".join(near[:45]) + "\n" + " ".join(near[45:]), 24: f"{text(30)} {leaked} {text(30)}",
            25: f"{line}\n{text(40)}", 26: f"{text(40)}\n{line}"}
    docs = spark.createDataFrame([(i, t, "en", "web", 0, *[f"{name} {i}" for name in NAMES]) for i, t in rows.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES))
    kept = {"language": set(rows) - {20, 21, 22}, "lines": set(rows), "near duplicates": set(rows) - {23}, "decontamination": set(rows) - {24}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, base)
        assert result.columns == docs.columns
        got = {r["doc_id"]: r for r in result.collect()}
        assert set(got) == kept[name], name
        assert all(r[n] == f"{n} {i}" for i, r in got.items() for n in NAMES)
        assert all(got[i]["text"] == t for i, t in clean.items())
        if name == "lines":
            assert line in got[25]["text"] and line not in got[26]["text"]
        assert stage(spark, docs.limit(0), base).count() == 0
