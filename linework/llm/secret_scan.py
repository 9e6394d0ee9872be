"""Secrets in texts: candidates by their form, then a random forest that removes false positives.

Everything runs as Spark expressions and Spark's own machine learning, without Python on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import whole_text
from linework.operators.lookup import broadcast_limit, measured_bytes
from linework.session import materialize

#: Access key ids with a fixed beginning, and runs of 16 or more characters that hold a digit.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9+/_-])"
             r"|(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2})")
KEY_ID = r"^(AKIA|ASIA)[A-Z0-9]{16}$"
#: Words before a value that name it as a credential, or as something harmless.
CREDENTIAL_NAMES = (r"(?i)(passw(or)?d|passwd|pwd|secret|token|api.?key|access.?key|private.?key"
                    r"|auth(?!or(?!i[sz]))|bearer|credential)")
HARMLESS_NAMES = r"(?i)(sha-?\d*|md5|hash|digest|checksum|commit|uuid|guid|isbn|order|invoice|card|phone|example|sample|dummy)"
#: What stands between a name and the value assigned to it.
ASSIGNS = r"[\"'\]]{0,2}\s{0,8}(?:=>|:=|[=:])\s{0,8}(?:(?i:bearer|basic|token)\s{1,8})?[\"']?"
#: A value of any length and characters assigned to a credential's name (group 3): up to the closing quote,
#: or else up to white space or a quote, without punctuation at its end.
ASSIGNED = (CREDENTIAL_NAMES + r"[\w-]{0,30}" + ASSIGNS + r"((?<=\")[^\n\"][^\n]*?(?=(?<!\\)\")"
            r"|(?<=')[^\n'][^\n]*?(?=(?<!\\)')|[^\s\"']*[^\s\"'.,:;)\]}])")
#: Values that only refer to one: variables, templates, calls, and addresses without a user.
REFERENCE = r"^(\$?\{.*\}|\$[A-Z_]+|%\w+%|<.*>|[A-Za-z_][\w.]*[(\[].*|\w+://[^/@]*(/.*)?)$"
#: Common words in identifiers, file names, placeholders and addresses.
COMMON_WORDS = ("access", "account", "admin", "article", "build", "changeme", "click", "client", "code", "com",
                "config", "content", "data", "default", "dummy", "example", "file", "form", "home", "html", "http",
                "https", "image", "index", "item", "key", "lib", "local", "login", "main", "name", "news", "none",
                "null", "number", "optional", "order", "page", "part", "password", "path", "photo", "placeholder",
                "product", "public", "release", "report", "required", "sample", "secret", "server", "service",
                "session", "site", "source", "src", "system", "table", "test", "the", "time", "token", "update",
                "upload", "user", "usr", "value", "version", "video", "view", "web", "www", "your")
CONTEXT = 40
REPLACEMENT = "[SECRET]"
#: Shorter secrets are replaced only where they are not part of a longer word.
LONG = 16


def find_candidates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every occurrence of a candidate: row (a number for the row of ``docs``), doc_id, candidate, position
    (from 1, of its first occurrence), and the text before and after it."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", whole_text(text_column).alias("text"))
    # The candidate is the given group of a match and ends it.
    patterns = {"form": (CANDIDATE, 0), "name": (ASSIGNED, 3)}
    parts = rows.select("*", *[c for kind, (pattern, group) in patterns.items() for c in (
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(f"{kind}_hits"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias(f"{kind}_values"),
        F.split("text", pattern, -1).alias(f"{kind}_gaps"))])

    def described(kind: str) -> Column:
        item = lambda name, i: F.coalesce(F.get(f"{kind}_{name}", i), F.lit(""))

        def describe(hit: Column, i: Column) -> Column:
            value = item("values", i)
            name = F.left(hit, F.length(hit) - F.length(value))
            before = F.concat(F.right(item("gaps", i - 1), F.lit(CONTEXT)), item("hits", i - 1), item("gaps", i), name)
            after = F.concat(F.left(item("gaps", i + 1), F.lit(CONTEXT)), item("hits", i + 1))
            return F.struct(value.alias("candidate"), F.position(value, F.col("text")).cast("long").alias("position"),
                            F.right(before, F.lit(CONTEXT)).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after"))

        return F.transform(f"{kind}_hits", describe)

    return parts.select("row", "doc_id", F.inline(F.concat(*map(described, patterns))))


def candidate_features() -> dict[str, Column]:
    """What the forest sees of a candidate: length, changes between kinds of characters, how much of it
    common words cover, whether it is part of a path, and the words around it."""
    text, size = F.col("candidate"), F.length("candidate")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    near = F.regexp_extract("before", r"((?:\S+\s+){0,2}\S*)$", 1)
    own = F.regexp_extract("before", r"((?:(?i:api|access|private)\s)?[\w.-]+)" + ASSIGNS + "$", 1)
    named = own.rlike(CREDENTIAL_NAMES) & ~own.rlike(HARMLESS_NAMES)  # then words further off do not count
    holds = lambda where, pattern: where.rlike(pattern).cast("double")
    return {
        "f_length": size.cast("double"),
        "f_changes": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        "f_digits": share("[0-9]"),
        "f_capitals": share("[A-Z]"),
        "f_different": F.size(F.array_distinct(F.split(text, ""))) / size,
        "f_hex": holds(text, "^([0-9a-f]+|[0-9A-F]+)$"),
        "f_words": 1 - F.length(F.regexp_replace(F.lower(text), "|".join(COMMON_WORDS), "")) / size,
        "f_path": share("/") + holds(F.col("before"), r"[/\\.@]$") + holds(F.col("after"), r"^[/\\.@]\w"),
        "f_key_id": holds(text, KEY_ID),
        "f_assigned": holds(F.col("before"), "[=:]\\W{0,4}$|" + ASSIGNS + "$"),
        "f_credential": holds(near, CREDENTIAL_NAMES),
        "f_harmless": (near.rlike(HARMLESS_NAMES) & ~named).cast("double"),
    }


def label_by_form(candidates: DataFrame) -> DataFrame:
    """Findings whose form settles what they are, as ``label``; null for all others.

    1: an access key id, or a value assigned to a credential's name that is long or mixes in digits or
    symbols. 0: digits only, parts of paths, values named as digests or numbers, references to values, and
    texts made of common words.
    """
    text, size = F.col("candidate"), F.col("f_length")
    mixed = ((F.col("f_digits") > 0) & (F.col("f_digits") < 1)) | text.rlike(r"[!$%&*^~@#?+]\S") | (size >= LONG)
    value = mixed & (size >= 6) & (F.col("f_words") < 0.3) & ~text.rlike(r"\s")
    harmless = ((F.col("f_digits") == 1) | (F.col("f_path") > 0.5) | (F.col("f_harmless") == 1)
                | (F.col("f_words") > 0.5) | text.rlike(REFERENCE))
    return candidates.withColumn("label", F.when(F.col("f_key_id") == 1, 1.0).when(harmless, 0.0)
                                 .when((F.col("f_assigned") == 1) & (F.col("f_credential") == 1) & value, 1.0))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5,
                 training_rows: int = 20_000, text_column: str = "text") -> DataFrame:
    """One row per document and distinct candidate: doc_id, candidate, position, length, score, is_secret.

    ``labelled`` holds findings (candidate, before, after, label 0 or 1) to learn from, at most
    ``training_rows`` of them; without it, findings of ``docs`` whose form settles them are used. With
    fewer than two kinds of labels there is nothing to learn and the form alone decides. Every occurrence is
    scored, by its form where that settles it and nothing is labelled; the highest score counts. Null and empty
    texts have no candidates; a null doc_id stays null; repeated rows give repeated findings.
    """
    features = candidate_features()
    described = materialize(find_candidates(docs, text_column).withColumns(features))
    known = label_by_form(described) if labelled is None else labelled.withColumns(features)
    known = known.where("label is not null").select(F.col("label").cast("double").alias("label"), *features, "candidate")
    known = materialize(known.orderBy(F.xxhash64("candidate"), "candidate").limit(training_rows))
    score = F.col("score")
    if known.select("label").distinct().count() < 2:
        scored = label_by_form(described).withColumn("score", F.coalesce("label", F.lit(0.0)))
    else:
        vector = VectorAssembler(inputCols=list(features), outputCol="features")
        forest = RandomForestClassifier(numTrees=40, maxDepth=6, seed=1, labelCol="label")
        model = forest.fit(vector.transform(known))
        scored = model.transform(vector.transform(described)).withColumn("score", vector_to_array("probability")[1])
        if labelled is None:
            scored = label_by_form(scored).withColumn("score", F.coalesce("label", "score"))
    best = scored.groupBy("row", "candidate").agg(F.first("doc_id").alias("doc_id"), F.min("position").alias("position"),
                                                  F.max("score").alias("score"))
    return best.select("doc_id", "candidate", "position", F.length("candidate").alias("length"), "score",
                         (score >= threshold).alias("is_secret"))


def redact(docs: DataFrame, findings: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every secret of ``findings`` replaced in its document; the columns stay as they are.
    Secrets of under ``LONG`` characters stay where they are part of a longer word.

    The secrets of the documents are broadcast when their measured size allows, else hashed for a join.
    """
    longest_first = F.array_sort(F.collect_set("candidate"), lambda a, b: F.length(b) - F.length(a))
    secrets = materialize(findings.where("is_secret").groupBy(F.col("doc_id").alias("found_id"))
                          .agg(longest_first.alias("found")))
    size = measured_bytes(secrets.select("found_id", F.concat_ws(" ", "found").alias("found")))
    secrets = F.broadcast(secrets) if size <= broadcast_limit(docs.sparkSession) else secrets.hint("shuffle_hash")
    quoted = lambda s: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                                F.lit(r"\E(?![\p{L}\p{N}])"))
    clean = F.aggregate(secrets["found"], docs[text_column], lambda t, s: F.when(
        F.length(s) < LONG, F.regexp_replace(t, quoted(s), F.lit(REPLACEMENT))).otherwise(F.replace(t, s, F.lit(REPLACEMENT))))
    return docs.join(secrets, docs["doc_id"].eqNullSafe(secrets["found_id"]), "left").select(
        *[F.when(secrets["found"].isNotNull(), clean).otherwise(docs[c]).alias(c) if c == text_column else docs[c]
          for c in docs.columns])
