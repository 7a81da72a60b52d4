"""Chat formatting: records of many layouts become canonical turns, and turns one training text with a loss mask.

A record's field paths, hashed, are its fingerprint, and each known fingerprint selects a mapping to turns. All steps
are column expressions, so records of different layouts pass through one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURNS = "array<struct<role:string,text:string>>"


def _listed(field: str, role: str, text: str):
    """Turns that are listed in one field."""
    names = {"human": "user", "gpt": "assistant", "bot": "assistant"}

    def turns(record: Column) -> Column:
        items = F.variant_get(record, f"$.{field}", f"array<struct<`{role}`:string,`{text}`:string>>")
        return F.transform(items, lambda t: F.struct(F.coalesce(*[F.when(t[role] == k, v) for k, v in names.items()], t[role]).alias("role"), t[text].alias("text")))
    return turns


def _single(**fields: tuple[str, ...]):
    """One turn a role; a role's fields are joined by an empty line, and a missing system turn is left out."""

    def turns(record: Column) -> Column:
        read = lambda name: F.variant_get(record, f"$.{name}", "string")
        made = F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *[F.nullif(read(n), F.lit("")) for n in names]).alias("text")) for role, names in fields.items()])
        return F.filter(made, lambda t: (t["role"] != "system") | (t["text"] != ""))
    return turns


#: Field paths of each known layout, and its mapping to turns.
LAYOUTS = {
    ("messages[].role", "messages[].content"): _listed("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): _listed("conversations", "from", "value"),
    ("prompt", "completion"): _single(user=("prompt",), assistant=("completion",)),
    ("prompt", "response"): _single(user=("prompt",), assistant=("response",)),
    ("system", "prompt", "response"): _single(system=("system",), user=("prompt",), assistant=("response",)),
    ("instruction", "output"): _single(user=("instruction",), assistant=("output",)),
    ("instruction", "input", "output"): _single(user=("instruction", "input"), assistant=("output",)),
}


#: The field paths that tell layouts apart.
KNOWN_PATHS = sorted({path for paths in LAYOUTS for path in paths})


def field_paths(record: Column) -> Column:
    """The paths of a record's fields, and of the fields of objects that it lists: ``prompt``, ``messages``, ``messages[].role``."""
    fields = lambda value: F.try_variant_get(value, "$", "map<string,variant>")

    def below(field: Column) -> Column:
        items = F.coalesce(F.try_variant_get(field["value"], "$", "array<variant>"), F.array().cast("array<variant>"))
        names = F.flatten(F.transform(items, lambda item: F.coalesce(F.map_keys(fields(item)), F.array().cast("array<string>"))))
        return F.concat(F.array(field["key"]), F.transform(names, lambda name: F.concat(field["key"], F.lit("[]."), name)))

    return F.flatten(F.transform(F.map_entries(fields(record)), below))


def fingerprint(record: Column) -> Column:
    """The hash of a record's known field paths; other fields, at any depth, don't change it."""
    known = F.array(*[F.lit(path) for path in KNOWN_PATHS])
    return F.xxhash64(F.array_join(F.array_intersect(known, field_paths(record)), "|"))


def canonical_turns(record: Column) -> Column:
    """The turns of a record (a VARIANT) as an array of role and text; null where its layout is unknown."""
    def mapped(own: Column) -> Column:
        return F.coalesce(*[F.when(own == F.xxhash64(F.lit("|".join(sorted(paths)))), turns(record)) for paths, turns in LAYOUTS.items()])

    # As the variable of a function, the fingerprint is computed once for all layouts.
    return F.get(F.transform(F.array(fingerprint(record)), mapped), F.lit(0)).cast(_TURNS)


def escape(text: Column) -> Column:
    """Text that can't hold a control string: "<|" becomes "<\\|", and "<\\|" one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(name: Column) -> Column:
    """A role on one line: backslashes and line ends are written out."""
    return escape(F.replace(F.replace(name, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_back(name: Column) -> Column:
    lines = F.regexp_replace(unescape(name), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.replace(lines, F.lit("\\\\"), F.lit("\\"))


def format_turns(turns: Column) -> Column:
    """The training text of turns, and the loss mask: where each assistant text starts (from 0) and its length."""
    safe = F.transform(turns, lambda t: F.struct(_role(F.coalesce(t["role"], F.lit(""))).alias("role"), escape(F.coalesce(t["text"], F.lit(""))).alias("text"), (F.coalesce(t["role"], F.lit("")) == "assistant").alias("loss")))
    text = F.array_join(F.transform(safe, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), "")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(so_far: Column, t: Column) -> Column:
        start = so_far["at"] + F.length(t["role"]) + len(START) + 1
        span = F.array(F.struct(start.alias("start"), F.length(t["text"]).alias("length")))
        return F.struct((start + F.length(t["text"]) + len(END) + 1).alias("at"), F.when(t["loss"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return F.struct(text.alias("formatted"), F.aggregate(safe, begin, step)["spans"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, as they were before formatting."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    body = lambda p: F.substr(p, F.lit(len(START) + 1))
    return F.transform(parts, lambda p: F.struct(_role_back(F.substring_index(body(p), "\n", 1)).alias("role"), unescape(F.substr(body(p), F.instr(body(p), F.lit("\n")) + 1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask."""
    return F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"])))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One training text for each conversation of a table with one row per turn.

    rows needs conv_id, turn, role and text; other columns are ignored. Turns stand by turn number, equal numbers by role and text;
    repeated rows stay. A null text or role is empty. Returns conv_id, formatted and loss. The texts' own control strings are
    escaped, so that read_turns gives back exactly what went in.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    messages = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    records = listed.select("conv_id", F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))
    return records.select("conv_id", format_turns(canonical_turns(F.col("record"))).alias("made")).select("conv_id", "made.*")


def conversation_digests(made: DataFrame) -> DataFrame:
    """What the training texts hold, read back from them, as counts and hashes to compare copies of a data set by."""
    turns = read_turns(F.col("formatted"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(read_loss(F.col("formatted"), F.col("loss")), "")
    return made.select("conv_id", turns.alias("turns"), learnt.alias("learnt"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
