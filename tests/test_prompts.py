"""Prompts and what is left to label, against rows written by hand; the model adapter with a stand-in model."""

import sys
from types import ModuleType, SimpleNamespace

import numpy as np

from crowdpulse.functions.emoji import lexicon_map
from crowdpulse.operators import labelling as L
from crowdpulse.operators.inference import GlossaryBackend, TransformersBackend, infer_batches
from crowdpulse.plans import jobs
from crowdpulse.plans.labeller import label_comments
from crowdpulse.schemas import TABLES


def test_batches_follow_the_ids(spark):
    rows = [(f"{i:03}", "youtube", f"text {i}") for i in range(45)] + [("900", "tiktok", "x")]
    found = L.assign_batches(spark.createDataFrame(rows, "comment_id string, platform string, comment string").repartition(4), buckets=1)
    expected = {(f"{i:03}", f"youtube-00000-{i // 20:09}", i % 20) for i in range(45)} | {("900", "tiktok-00000-000000000", 0)}
    assert {(r["comment_id"], r["batch_id"], r["slot"]) for r in found.collect()} == expected


def test_prompt_text(spark):
    rows = [("b", 1, 'say "hi"'), ("b", 0, "first\nline"), ("b", 2, "مزيان"), ("c", 0, "alone")]
    found = L.build_prompts(spark.createDataFrame(rows, "batch_id string, slot int, comment string"))
    assert sorted(map(tuple, found.collect())) == [
        ("b", 3, 'Comments:\n0: "first\nline"\n1: "say "hi""\n2: "مزيان"'), ("c", 1, 'Comments:\n0: "alone"'),
    ]


def test_comments_still_to_label(spark, tmp_path):
    """Emoji, blank and missing texts are labelled without the model; repeats stay separate comments."""
    youtube = [("ana", "bravo"), ("ana", "bravo"), ("ana", "😂"), ("ana", "  "), ("ana", None), ("ana", "nan"), ("ana", "ok 😂")]
    spark.createDataFrame(youtube, TABLES["youtube_comments"]).write.parquet(str(tmp_path / "youtube_comments.parquet"))
    spark.createDataFrame([("bob", "¿?", 1), ("bob", "12", None)], TABLES["tiktok_comments"]).write.parquet(str(tmp_path / "tiktok_comments.parquet"))
    found = jobs.unlabelled_comments(spark, str(tmp_path)).collect()
    assert len({r["comment_id"] for r in found}) == len(found)
    assert sorted((r["platform"], r["comment"]) for r in found) == [
        ("tiktok", "12"), ("tiktok", "¿?"), ("youtube", "bravo"), ("youtube", "bravo"), ("youtube", "ok 😂"),
    ]


class Inputs(dict):
    def to(self, device):
        return self


class Tokenizer:
    """Stand-in: a token is a character's code; 0 pads."""

    pad_token, eos_token = None, "</s>"

    def apply_chat_template(self, chats, **options):
        assert options["padding"] and options["add_generation_prompt"] and self.pad_token == "</s>"
        texts = [chat[0]["content"] + "|" + chat[1]["content"] for chat in chats]
        width = max(map(len, texts))
        return Inputs(input_ids=np.array([[0] * (width - len(t)) + [ord(c) for c in t] for t in texts]))

    def batch_decode(self, rows, skip_special_tokens):
        return ["".join(chr(c) for c in row if c) for row in rows]


class Model:
    """Stand-in: answers with the last three tokens of the prompt."""

    device, sizes = "cpu", []

    def eval(self):
        pass

    def generate(self, input_ids, max_new_tokens, do_sample):
        assert not do_sample
        self.sizes.append(len(input_ids))
        return np.concatenate([input_ids, input_ids[:, -3:]], axis=1)


def test_model_adapter_answers_prompts_in_padded_batches(monkeypatch):
    class NoGrad:
        __enter__ = __exit__ = lambda self, *_: None

    torch, transformers = ModuleType("torch"), ModuleType("transformers")
    torch.no_grad = NoGrad
    transformers.AutoTokenizer = SimpleNamespace(from_pretrained=lambda name, padding_side: Tokenizer())
    transformers.AutoModelForCausalLM = SimpleNamespace(from_pretrained=lambda name, device_map: Model())
    monkeypatch.setitem(sys.modules, "torch", torch)
    monkeypatch.setitem(sys.modules, "transformers", transformers)
    backend = TransformersBackend("stand-in", load_in_8bit=False, system_prompt="terms: bravo", prompts_at_once=2)
    assert backend.load()(["a long prompt 001", "p 002", "p 003"], [[], [], []]) == ["001", "002", "003"]
    assert Model.sizes == [2, 1]
    assert backend.cache_key() != TransformersBackend("stand-in", load_in_8bit=False).cache_key()


def test_months_and_latest_category(spark):
    from crowdpulse.operators import audience as A

    rows = [("ana", t, "Positive", 1.0) for t in (0, 86400 * 40, 1_700_000_000_000_000, 1_700_000_000_000_000_000, None)]
    labelled = spark.createDataFrame(rows, "user_name string, timestamp bigint, predicted_sentiment string, confidence double")
    found = A.monthly_sentiment_trend(labelled).orderBy("month").collect()
    assert [(str(r["month"]), r["comments"], r["previous_score"]) for r in found] == [("1970-01-01", 1, None), ("1970-02-01", 1, 100.0)]

    roster = spark.sql("SELECT 'ana' username, c category, d added_at FROM VALUES ('old', TIMESTAMP'2024-01-01'), ('new', TIMESTAMP'2024-02-01'), ('undated', NULL) AS t(c, d)")
    channels = spark.createDataFrame([], "user_name string, channel_title string")
    summary = spark.createDataFrame([], "platform string, user_name string, sentiment_score double, total_comments bigint")
    assert A.roster_scorecard(roster, channels, summary).first()["category"] == "new"


def test_prompts_are_answered_in_small_portions_and_carried_rows_stay_as_they_are(spark):
    class CountsPrompts:
        """Made-up model: its reply is the number of prompts that it was given together."""

        def cache_key(self):
            return "counts-prompts"

        def load(self):
            return lambda prompts, texts: [str(len(prompts))] * len(prompts)

    prompts = spark.range(1300).coalesce(1).selectExpr(
        "cast(id as string) batch_id", "1 n", "'p' prompt", "array('é😍') texts",
        "array(named_struct('slot', 0, 'likes', if(id % 2 = 0, id, null), 'at', timestamp_micros(id), 'text', 'é😍\"'), null) rows",
    )
    found = infer_batches(prompts, CountsPrompts(), carry=("rows",))
    assert found.schema["rows"].dataType.simpleString() == prompts.schema["rows"].dataType.simpleString()
    rows = {r["batch_id"]: r for r in found.collect()}
    assert max(int(r["response"]) for r in rows.values()) <= 512
    assert {b: r["rows"] for b, r in rows.items()} == {r["batch_id"]: r["rows"] for r in prompts.collect()}


def test_a_worker_takes_few_prompts_at_a_time(spark, tmp_path):
    """The memory of a worker must not follow the number of prompts in its task."""
    setting, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []

    def store(df):
        seen.append(int(spark.conf.get(setting)))
        path = str(tmp_path / str(len(seen)))
        df.write.parquet(path)
        return spark.read.parquet(path)

    before = spark.conf.get(setting)
    comments = spark.range(50).selectExpr("cast(id as string) comment_id", "'tiktok' platform", "concat('bravo ', id) comment")
    lexicon = lexicon_map(spark.createDataFrame([("🤓", 0.65, 0.05, 0.30)], "emoji string, pos double, neg double, neu double"))
    found = label_comments(comments, lexicon, GlossaryBackend({"bravo": 1}), store_replies=store)
    assert found.where("predicted_sentiment = 'Positive'").count() == 50
    assert 0 < seen[-1] <= 512
    assert spark.conf.get(setting) == before
