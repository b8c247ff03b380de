import numpy as np

from daybook.llm.language import BLANK, ORDER, CharacterModel, character_runs, document_languages, identify_language, learn_languages


def test_probabilities_add_up_to_one():
    runs, _, _ = character_runs(["the theme then", "there"])
    found, times = np.unique(runs, axis=0, return_counts=True)
    model = CharacterModel.fit(found, times)
    letters = np.unique(runs[:, -1])
    unseen = 2.0**model.floor
    for context in [*runs[:9, :-1], np.array([BLANK, 122, 122], np.uint32)]:
        rows = np.concatenate([np.tile(context, (len(letters), 1)), letters[:, None]], axis=1).astype(np.uint32)
        share = np.exp2(model.log2(rows)).sum()
        assert 1 - unseen <= share <= 1 + 1e-9
    assert rows.shape[1] == ORDER


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = document_languages(spark, small_dir).where("held_out").join(docs, "doc_id").collect()
    right = np.mean([r.lang_pred == r.lang for r in got if len(r.text) > 20])
    assert right >= 0.97
    assert all(0 <= r.score <= 1 for r in got) and np.mean([r.rejected for r in got]) < 0.02


def test_odd_texts(spark):
    words = {"en": "the cat and the dog went to the house with them ", "de": "der hund und die katze gingen zum haus mit ihnen "}
    rows = [(i, ("en", "de")[i % 2], words[("en", "de")[i % 2]] * 5) for i in range(40)] + [(99, None, "x"), (98, "en", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    models = learn_languages(labelled)
    assert models.languages == ["de", "en"]
    texts = [None, "", "123 !?", "THE DOG AND THE CAT!", "die katze", "щжцч " * 50, "the house " * 30000]
    docs = spark.createDataFrame(list(enumerate(texts)), "lang_score int, text string")
    got = {r.text: r for r in identify_language(docs, models).collect()}
    assert [got[t].lang_pred for t in texts[:5]] == ["und", "und", "und", "en", "de"]
    assert got[texts[5]].lang_rejected and not got[texts[6]].lang_rejected and got[None].lang_rejected
    nothing = learn_languages(labelled.limit(0))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}
