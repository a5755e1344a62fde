"""The corpus pipeline on a small lake made up for the test: what each stage keeps."""

import random
from collections import Counter, defaultdict

import corpus_pipeline


def test_each_stage_keeps_what_it_should(spark, scratch):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(3, 9))) for _ in range(2_000)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    texts = {i: prose(120) for i in range(300)}
    toxic = set(range(0, 300, 6))
    for i in toxic:
        texts[i] = f"you worthless idiot {texts[i]} shut up moron"
    texts[301] = texts[7].replace(" ", "\n", 3)  # equal but for white space
    words = prose(4_000).split()
    texts[302], texts[303] = " ".join(words), " ".join([*words[:-1], "changed"])  # near copies
    texts |= {304: None, 305: "", 306: prose(20_000)}
    rows = [(i, t, "en" if i % 5 else None, "web" if i % 3 else None, "x") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i in toxic), i % 2) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = docs.columns, [r.doc_id for r in docs.select("doc_id").collect()]
    assert all(kept[name][0] == columns for name, _ in corpus_pipeline.STAGES[:-1])
    clean = set(texts) - toxic
    assert sorted(kept["toxicity"][1]) == sorted(clean)
    assert sorted(kept["exact duplicates"][1]) == sorted(clean - {301, 305})
    assert sorted(kept["near duplicates"][1]) == sorted(clean - {301, 305, 303})
    mix = Counter(kept["source mix"][1])
    assert set(mix) <= clean - {301, 305, 303} and max(mix.values()) == 2
    packed = defaultdict(int)
    for r in docs.collect():
        packed[r.doc_id] += r.length
    assert packed == {i: n * len(texts[i].split()) for i, n in mix.items() if texts[i]}
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()
