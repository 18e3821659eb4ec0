"""Sending prompts to a language model from Spark tasks.

A *backend* is a picklable object with ``load()`` returning a callable that maps a
list of prompts (and the texts of each prompt, in slot order) to a list of raw
replies. ``load()`` runs once per Python worker and its result is cached there,
so a model is loaded once per worker rather than once per batch of rows. Prompts
travel to the workers in Arrow batches through ``mapInPandas``.

Inference is the costly, non-deterministic step: callers store the replies
(``checkpoint`` into the shared checkpoint folder or a written table) before
anything fans out from them, so a recomputation never calls the model twice.
They store them inside ``small_batches``, which bounds what a worker holds.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdpulse.session import ship_package

REPLY_SCHEMA = "batch_id string, n int, prompt string, response string"
REPLY_COLUMNS = ["batch_id", "n", "prompt", "response"]
MAX_NEW_TOKENS = 512
PROMPTS_AT_ONCE = 512
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_LOADED: dict[str, Callable] = {}


def _loaded(backend) -> Callable:
    key = backend.cache_key()
    fn = _LOADED.get(key)
    if fn is None:
        fn = backend.load()
        _LOADED[key] = fn
    return fn


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside hand at most ``PROMPTS_AT_ONCE`` rows to Python together.

    A prompt travels with its texts and rows, so Spark's usual batch of 10,000 would let a
    worker's memory grow with the number of prompts in its task for a long time.
    """
    before = spark.conf.get(ARROW_ROWS)
    if not 0 < int(before) <= PROMPTS_AT_ONCE:  # zero or less means no limit
        spark.conf.set(ARROW_ROWS, str(PROMPTS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, before)


@dataclass(frozen=True)
class ReplyJournal:
    """Keeps replies while a task still runs, so a rerun need not ask for them again.

    Each task has a file of its own in ``folder`` and adds the replies of ``prompts`` prompts at
    a time. All tasks must reach the folder, on a file system that shows what was appended.
    """

    folder: str
    prompts: int

    @contextmanager
    def open(self) -> Iterator[Callable[[Iterable[str], list[str]], None]]:
        from pyarrow import fs

        files, path = fs.FileSystem.from_uri(self.folder)
        files.create_dir(path)
        with files.open_output_stream(f"{path}/{uuid.uuid4().hex}.json") as out:

            def keep(batch_ids: Iterable[str], replies: list[str]) -> None:
                lines = [json.dumps({"batch_id": b, "response": r}) + "\n" for b, r in zip(batch_ids, replies, strict=True)]
                out.write("".join(lines).encode())
                out.flush()

            yield keep

    def read(self, spark: SparkSession) -> DataFrame:
        """``batch_id, response`` of every prompt answered so far; a line cut off by a stop does not count."""
        lines = spark.read.schema("batch_id string, response string").option("mode", "DROPMALFORMED").json(self.folder)
        return lines.where("batch_id is not null and response is not null").dropDuplicates(["batch_id"])


def infer_batches(
    prompts: DataFrame, backend, partitions: int | None = None, carry: tuple[str, ...] = (), journal: ReplyJournal | None = None
) -> DataFrame:
    """One raw reply per prompt: (batch_id, n, prompt, response) plus the ``carry`` columns.

    ``partitions`` spreads prompts over that many tasks (for instance the number of
    GPUs); by default the input's partitioning is kept. ``carry`` columns pass
    through unchanged, so the rows a prompt labels can travel with its reply. They
    travel as one VARIANT value a prompt, which Python neither reads nor unpacks.
    ``journal`` keeps the replies of every few prompts as soon as the model gave them.
    """
    ship_package(prompts.sparkSession)
    carried = StructType([prompts.schema[name] for name in carry]).simpleString()
    packed = [F.to_variant_object(F.struct(*carry)).alias("carried")] if carry else []
    source = prompts.select("batch_id", "n", "prompt", "texts", *packed)
    if partitions:
        source = source.repartition(partitions, "batch_id")
    columns = [*REPLY_COLUMNS, *(["carried"] if carry else [])]
    at_once = journal.prompts if journal else PROMPTS_AT_ONCE

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = _loaded(backend)
        with journal.open() if journal else nullcontext() as keep:
            for pdf in batches:
                for at in range(0, len(pdf), at_once):
                    part = pdf.iloc[at : at + at_once]
                    texts = [list(t) if t is not None else [] for t in part["texts"]]
                    replies = generate(list(part["prompt"]), texts)
                    if keep:
                        keep(part["batch_id"], replies)
                    yield part.assign(response=replies)[columns]

    replies = source.mapInPandas(run, REPLY_SCHEMA + (", carried variant" if carry else ""))
    if not carry:
        return replies
    unpacked = replies.withColumn("carried", F.variant_get("carried", "$", carried))
    return unpacked.select(*REPLY_COLUMNS, *[F.col("carried")[name].alias(name) for name in carry])


class GlossaryBackend:
    """Offline backend: answers each prompt from the dialect glossary.

    It stands in for the language model where none is available (tests, dry runs)
    and replies in the format the model is asked for, so the reply parser and the
    rest of the labeller run unchanged. It does not reproduce a model's labels.
    """

    def __init__(self, terms: dict[str, int]):
        self.terms = dict(terms)

    def cache_key(self) -> str:
        return "glossary:" + json.dumps(sorted(self.terms.items()), ensure_ascii=False)

    def load(self) -> Callable:
        terms = self.terms

        def generate(prompts: list[str], texts: list[list[str]]) -> list[str]:
            out = []
            for batch in texts:
                items = [{"id": i, "sentiment": glossary_label_text(t, terms)} for i, t in enumerate(batch)]
                out.append(json.dumps(items, ensure_ascii=False))
            return out

        return generate


def glossary_label_text(text: str | None, terms: dict[str, int]) -> str:
    """Label of one text under the glossary rules (see ``functions.glossary``)."""
    import regex

    tokens = regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (text or "").lower())
    score, i, negate_at = 0, 0, -1
    while i < len(tokens):
        pair = terms.get(tokens[i] + " " + tokens[i + 1]) if i + 1 < len(tokens) else None
        polarity, width = (pair, 2) if pair is not None else (terms.get(tokens[i]), 1)
        if polarity is None:
            i += 1
            continue
        if polarity == -2:
            negate_at = i + width
        else:
            score += -polarity if negate_at == i else polarity
        i += width
    return "Positive" if score > 0 else "Negative" if score < 0 else "Neutral"


SYSTEM_PROMPT = (
    "You label the sentiment of social-media comments written in Tunisian Arabic "
    "(Darja, in Arabic or Latin script), French or English. For every numbered comment, "
    "answer Positive, Negative or Neutral. Reply with a JSON array only, one object per "
    'comment: [{"id": <number>, "sentiment": "<label>"}].'
)


class TransformersBackend:
    """Hugging Face chat model with greedy decoding (requires torch and transformers).

    ``system_prompt`` comes before every prompt; ``operators.audience.system_message`` writes
    one with the terms of a glossary. Prompts are answered ``prompts_at_once`` together,
    padded on the left to one length. The model is loaded once per Python worker.
    """

    def __init__(
        self, model_name: str, max_new_tokens: int = MAX_NEW_TOKENS, load_in_8bit: bool = True,
        system_prompt: str = SYSTEM_PROMPT, prompts_at_once: int = 8,
    ):
        self.model_name = model_name
        self.max_new_tokens = max_new_tokens
        self.load_in_8bit = load_in_8bit
        self.system_prompt = system_prompt
        self.prompts_at_once = prompts_at_once

    def cache_key(self) -> str:
        return f"hf:{self.model_name}:{self.max_new_tokens}:{self.load_in_8bit}:{self.system_prompt}"

    def load(self) -> Callable:
        try:
            import torch
            from transformers import AutoModelForCausalLM, AutoTokenizer
        except ImportError as exc:
            raise RuntimeError("TransformersBackend needs torch and transformers installed") from exc

        kwargs = {"device_map": "auto"}
        if self.load_in_8bit:
            from transformers import BitsAndBytesConfig

            kwargs["quantization_config"] = BitsAndBytesConfig(load_in_8bit=True)
        tokenizer = AutoTokenizer.from_pretrained(self.model_name, padding_side="left")
        if tokenizer.pad_token is None:
            tokenizer.pad_token = tokenizer.eos_token
        model = AutoModelForCausalLM.from_pretrained(self.model_name, **kwargs)
        model.eval()
        system = {"role": "system", "content": self.system_prompt}
        at_once, max_new = self.prompts_at_once, self.max_new_tokens

        def generate(prompts: list[str], texts: list[list[str]]) -> list[str]:
            replies = []
            for at in range(0, len(prompts), at_once):
                chats = [[system, {"role": "user", "content": prompt}] for prompt in prompts[at : at + at_once]]
                inputs = tokenizer.apply_chat_template(
                    chats, add_generation_prompt=True, padding=True, return_dict=True, return_tensors="pt"
                ).to(model.device)
                with torch.no_grad():
                    out = model.generate(**inputs, max_new_tokens=max_new, do_sample=False)
                replies += tokenizer.batch_decode(out[:, inputs["input_ids"].shape[-1] :], skip_special_tokens=True)
            return replies

        return generate
