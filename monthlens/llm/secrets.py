"""Secrets in texts, with a random forest that removes false positives.

A pattern finds every value given to a credential's name, of any length and with
any characters, every long run of token characters that holds a digit, and those
that start like a known issuer's keys. What a finding looks like and what stands
around it are features of a forest trained on labelled findings, and only
findings that it takes for secrets are redacted.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthlens.llm.numbering import unused
from monthlens.session import materialize

#: Words in a name or beside a value that say it is a credential; the first are for what people type.
PASSWORD = r"pass(?:word|wd|phrase|code)|(?<![a-z])pass(?![a-z])|pwd"
CREDENTIAL = rf"(?i:{PASSWORD}|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth(?!or(?!i[sz]))|bearer)"
#: Starts of keys that name their issuer.
ISSUER = "(?:AKIA|ASIA|gh[oprsu]_|github_pat_|[rs]k_live_|[rs]k_test_|sk-|xox[abeprs]-|glpat-|AIza|eyJ|npm_|hf_)"

RUN = rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9]|{ISSUER})[A-Za-z0-9+/_-]{{16,}}+"
SCHEME = r"(?:(?i:bearer|basic|token)\h)?"
#: A credential's name up to the value: ``password=``, ``"api_key": ``, ``db_pass: str = ``, ``Authorization: Bearer ``.
NAMED = rf"""{CREDENTIAL}[\w.-]{{0,24}}[\\"'\])]{{0,3}}\h{{0,16}}(?::\h?\w{{1,12}}\h?(?==))?[=:]{{1,2}}>?\h{{0,16}}{SCHEME}"""
#: What is no part of a bare value: punctuation at its end, or the next parameter of a query string.
END = r"""(?:[.,;:)\]}>"'`\\]|!!+|##+|\$\$+|%%+|&&+|\*\*+){0,4}+(?:\s|$)|&[\w.-]{1,40}=|\\?["'`][,;)\]}]"""


def quoted(mark: str) -> str:
    """A value between two quotation marks. One with blanks around a long run is text, in which the run counts by itself."""
    inside = rf"[^{mark}\\\r\n]"
    whole = rf"(?!(?={inside}*?\h){inside}*?{RUN})(?=\h*+[^\s{mark}])"
    return rf"(?<={NAMED}{mark}){whole}{inside}*+(?:\\.{inside}*+)*+(?={mark})|(?<={NAMED}\\{mark}){whole}{inside}++(?=\\{mark})"


BARE = rf"""(?<={NAMED}\\?["'`]?)(?!["'`\\=:>]|(?i:bearer|basic|token)\h|\w{{1,12}}://)(?:(?!{END})\S)++"""
QUOTED = "|".join(quoted(mark) for mark in ('"', "'", "`"))
# The first conditions are quick and spare most places in a text the search for a name: a blank
# before the value follows a sign or the last letter of a scheme.
VALUE = rf"""(?<=[=:>\h"'`])(?<![^=:>\hrcnRCN]\h)(?<=[=:]>?\h{{0,16}}(?:\w{{5,6}}\h)?\\?["'`]?)(?:{QUOTED}|{BARE})"""
TOKEN = f"{VALUE}|{RUN}"
AROUND = 80
MASK = "<SECRET>"

#: Words that make up readable identifiers and paths.
DICTIONARY = (
    "access", "account", "admin", "api", "app", "archive", "asset", "backup", "build", "cache", "chapter", "client", "code", "common",
    "config", "content", "customer", "data", "default", "document", "download", "error", "event", "example", "export", "feature", "file",
    "final", "folder", "group", "handler", "home", "image", "import", "index", "info", "invoice", "item", "library", "list", "local",
    "main", "manager", "message", "model", "module", "name", "number", "order", "output", "package", "page", "project", "public",
    "release", "report", "request", "response", "result", "sample", "server", "service", "session", "source", "static", "status",
    "system", "table", "test", "update", "upload", "user", "value", "version", "video", "view", "web",
)
#: Words of passwords that people make up, and of plain sentences.
SPOKEN = (
    "let", "me", "in", "now", "open", "purple", "ladder", "cheese", "window", "summer", "winter", "dragon", "monkey", "sun", "blue", "love", "we", "wizard",
    "never", "they", "garden", "river", "happy", "work", "time", "see", "below", "and", "the", "was", "small", "friend", "london", "tiger", "secure", "hello",
)
#: Words beside a value that say it is a harmless number or digest.
HARMLESS = r"(?i)(sha\d*|md5|digest|checksum|commit|revision|uuid|guid|hash|isbn|order|invoice|phone|card|account|version|build|id)\b"
#: What stands in place of a credential: variables, calls, types, states and masks.
STAND_IN = r"""(?i)^(\W+|[<{\[%].*|\$[{(]?\w+[})]?|none|null|nil|true|false|yes|no|on|off|undefined|required|optional|missing|invalid|incorrect|wrong|empty|""" \
    r"""expired|changed|reset|hidden|redacted|str|string|text|int|integer|bool|boolean|bytes|any|object|x{3,}|[\w.]+\((["'].*)?|""" \
    r"""(os|env|process|self|this|config|settings|request|args|var|secrets)[.\[].*)$"""

FEATURES = [
    "length", "digits", "capitals", "hexadecimal", "turns", "dictionary", "separators", "distinct", "issuer", "assigned", "quoted", "credential",
    "harmless", "path", "named", "password", "stand_in", "blanks", "symbols",
]


def features(token: Column, before: Column, after: Column) -> dict[str, Column]:
    """What the forest knows of a finding: the run of characters and up to ``AROUND`` characters on either side."""
    n = F.length(token)
    share = lambda pattern: F.regexp_count(token, F.lit(pattern)) / n
    readable = F.length(F.regexp_replace(F.lower(token), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    last = F.substring_index(before, "\n", -1)
    return {
        "length": n.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "hexadecimal": token.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        # changes between letters and digits or between cases: random text has many
        "turns": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "dictionary": 1 - readable / n,
        "separators": share("[+/_-]"),
        "distinct": F.size(F.array_distinct(F.split(token, ""))) / n,
        "issuer": token.rlike("^" + ISSUER).cast("double"),
        "assigned": last.rlike(r"""[=:]\s*["']?$""").cast("double"),
        "quoted": last.rlike(r"""["']$""").cast("double"),
        "credential": last.rlike(CREDENTIAL + r"""\W*$""").cast("double"),
        "harmless": last.rlike(HARMLESS + r"""\W*$""").cast("double"),
        "path": (last.rlike(r"(://|[./\\])\S*$") | after.rlike(r"^(\.[a-z]{1,5}\b|[\\])")).cast("double"),
        "named": last.rlike(NAMED + r"""\\?["'`]?$""").cast("double"),
        "password": last.rlike(rf"""(?i:{PASSWORD})[\w.-]*[^\w.]*(\w+\h?=\h*)?["'`]?$""").cast("double"),
        "stand_in": token.rlike(STAND_IN).cast("double"),
        "blanks": share(r"\s"),
        "symbols": share(r"[^\sA-Za-z0-9+/_-]"),
    }


def example_findings(spark: SparkSession, each: int = 300) -> DataFrame:
    """Labelled findings made up by rule: ``token``, ``before``, ``after`` and ``secret``, ``each`` of every kind.

    They teach the forest the shapes of common credentials and of their usual
    look-alikes where no reviewed findings are at hand.
    """
    digest = lambda salt: F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")).cast("binary"), 256)
    letters = lambda salt: F.regexp_replace(F.base64(F.unhex(digest(salt))), "[+/=]", "")
    pick = lambda salt, options: F.array(*map(F.lit, options))[F.pmod(F.xxhash64(F.col("id"), F.lit(salt)), F.lit(len(options))).cast("int")]
    names = ["password=", 'token = "', "secret: ", 'api_key = "', "Authorization: Bearer ", "passwd: '", "access_key=", "with the token "]
    words = [w for w in DICTIONARY]
    word = lambda salt: pick(salt, words)
    spoken = lambda salt: pick(salt, SPOKEN)
    size = lambda low, high: F.lit(low) + F.pmod(F.xxhash64("id"), F.lit(high - low)).cast("int")
    typed = ["password=", "password: ", 'password = "', '"password": "', "DB_PASS=", "pwd=", "passwd: '", "Password: ", "passphrase = '"]
    keys = ["secret=", 'token = "', "api_key=", 'client_secret: "', "auth_token=", '"access_key": "']
    said = ["the secret: ", "Secret: ", "token: ", 'a token: "', "auth: ", "credentials: ", 'the secret: "']
    number = lambda salt, below: F.pmod(F.xxhash64(F.col("id"), F.lit(salt)), F.lit(below)).cast("string")
    mark = lambda salt: pick(salt, ["-", " ", ".", "_"])
    undigited = lambda c: F.translate(c, "0123456789", "QWERTZUIOP")
    stand_ins = [
        "None", "null", "true", "required", "string", "str", "$PASSWORD", "${TOKEN}", "<SECRET", "<password", "{{ password }}", "****", "xxxx", "os.environ[",
        "getpass(", "config.password", "invalid", "%s",
    ]
    digits = F.substring(F.regexp_replace(F.concat(digest("a"), digest("b"), digest("c")), "[a-f]", ""), 1, 30)
    kinds = [
        (True, names, F.substring(digest("hex"), F.lit(1), size(16, 64))),
        (True, names, F.substring(letters("b64"), F.lit(1), size(18, 40))),
        (True, ["", "the key ", "id: ", "uses "], F.concat(F.lit("AKIA"), F.substring(F.upper(letters("aws")), 1, 16))),
        (True, ["", "token ", "found "], F.concat(pick("p", ["ghp_", "sk_live_", "xoxb-", "glpat-"]), F.substring(letters("gh"), 1, 32))),
        (True, ["", "the key ", "id: ", "uses "], F.concat(F.lit("AKIA"), undigited(F.substring(F.upper(letters("bare")), 1, 16)))),
        (True, ["", "token ", "found "], F.concat(pick("q", ["ghp_", "sk_live_", "xoxb-", "glpat-"]), undigited(F.substring(letters("gl"), 1, 32)))),
        (True, typed, F.concat(spoken("t1"), number("t2", 1000))),
        (True, typed, F.concat(spoken("u1"), pick("u2", ["", "", "-", ".", "_"]), pick("u3", ["", *words, *SPOKEN]))),
        (True, typed, F.concat(spoken("v1"), mark("v5"), spoken("v2"), mark("v5"), spoken("v3"), pick("v4", ["", " now", "-again"]))),
        (True, typed + keys, F.concat(F.substring(letters("w1"), 1, 4), pick("w2", list("&!@#$%^*.,")), F.substring(letters("w3"), F.lit(1), size(2, 12)), pick("w4", ["", "!", "?", "$"]))),
        (True, typed + keys, F.substring(letters("short"), F.lit(1), size(6, 18))),
        (False, typed + keys + said, pick("x", stand_ins)),
        (False, said, spoken("y")),
        (False, said, F.concat_ws(" ", spoken("z1"), spoken("z2"), spoken("z3"), spoken("z4"), pick("z5", words))),
        (False, ["tokens: ", "max_tokens = ", "token_count=", "tokens=", "auth_timeout: "], number("n", 100000)),
        (False, ["", "card ", "call ", "order ", "no. ", "account: "], F.substring(digits, F.lit(1), size(16, 24))),
        (False, ["commit ", "sha256: ", "md5 = ", "digest ", "revision "], F.substring(digest("git"), F.lit(1), size(32, 64))),
        (False, ["", "uuid ", "id = ", "/"], F.regexp_replace(F.substring(digest("uuid"), 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")),
        (False, ["", "see ", "https://example.com/", "in /"], F.concat_ws("/", word("1"), word("2"), F.concat(word("3"), F.col("id").cast("string")))),
        (False, ["", "call ", "the "], F.concat_ws("_", word("4"), word("5"), word("6"), F.col("id").cast("string"))),
    ]
    made = None
    for number, (secret, before, token) in enumerate(kinds):
        rows = spark.range(number * each, (number + 1) * each, 1, 1).select(
            token.alias("token"), F.concat(F.lit("and so "), pick("before", before)).alias("before"), F.lit(" then").alias("after"), F.lit(secret).alias("secret")
        )
        made = made.unionByName(rows) if made else rows
    return made.coalesce(4)


def train(findings: DataFrame, trees: int = 20, depth: int = 6) -> PipelineModel:
    """Fit the forest on findings with a boolean ``secret``; those with a null are left out.

    Both kinds must be there, or the forest learns that all findings are alike.
    """
    known = materialize(findings.sparkSession, findings.where(F.col("secret").isNotNull() & F.col("token").isNotNull()))
    none = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = known.select(F.col("secret").cast("double").alias("label"), *(c.alias(n) for n, c in features(F.col("token"), none("before"), none("after")).items()))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="vector")
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=trees, maxDepth=depth, seed=7, probabilityCol="p", rawPredictionCol="raw")
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def find(docs: DataFrame, model: PipelineModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per finding: ``key``, ``nth`` and ``start`` in the text from 0, ``token`` and ``score``.

    ``score`` is the share of the forest for a secret. Null and empty texts have
    no findings. Other columns of ``docs`` are ignored; repeated rows repeat theirs.
    """
    row, gaps, tokens = unused(docs, "row"), F.split(F.col(text), TOKEN), F.regexp_extract_all(F.col(text), F.lit(TOKEN), 0)
    head, tail = (lambda c: F.left(c, F.lit(AROUND))), (lambda c: F.right(c, F.lit(AROUND)))
    cut = docs.where(F.col(text).rlike(TOKEN)).select(F.monotonically_increasing_id().alias(row), F.col(key).alias(key), gaps.alias("gaps"), tokens.alias("tokens"))
    # each finding goes on with the ends of what stands next to it, never with the whole text
    one = lambda t, i: F.struct(
        t.alias("token"), F.length(F.get("gaps", i)).alias("gap"), tail(F.get("gaps", i)).alias("left"), head(F.get("gaps", i + 1)).alias("right")
    )
    each = cut.select(row, key, F.posexplode(F.transform("tokens", one)).alias("nth", "finding")).select(row, key, "nth", "finding.*")
    each = each.withColumns({"head": head(F.concat(head(F.col("token")), "right")), "tail": tail(F.concat("left", tail(F.col("token"))))})
    order = Window.partitionBy(row).orderBy("nth")
    # the text around a finding runs on through its neighbours, each at least a character long
    earlier = F.array_join(F.collect_list("tail").over(order.rowsBetween(-AROUND, -1)), "")
    later = F.array_join(F.collect_list("head").over(order.rowsBetween(1, AROUND)), "")
    rows = each.select(
        key, "nth", "token", (F.sum(F.col("gap") + F.length("token")).over(order) - F.length("token")).cast("int").alias("start"),
        tail(F.concat(earlier, "left")).alias("before"), head(F.concat("right", later)).alias("after"),
    )
    described = rows.withColumns(features(F.col("token"), F.col("before"), F.col("after")))
    return model.transform(described).select(key, "nth", "start", "token", vector_to_array("p")[1].alias("score"))


def redact(docs: DataFrame, model: PipelineModel, threshold: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace every secret in ``text`` by ``MASK``; all rows and columns stay.

    Only documents with a secret are joined to their findings, by key and text
    together, so rows with a null or repeated key are masked like others.
    """
    of, nth = unused(docs, "of"), unused(docs, "nth")
    row = F.xxhash64(F.col(key), F.col(text))
    found = find(docs.select(row.alias(of), F.col(text).alias("text")), model, of, "text")
    # a verdict for each finding in turn, so that it is looked up by its place
    verdict = F.struct("nth", (F.col("score") >= threshold).alias("secret"))
    places = found.groupBy(of).agg(F.array_sort(F.collect_set(verdict)).alias(nth)).where(F.exists(nth, lambda v: v["secret"]))
    has = F.coalesce(F.col(text).rlike(TOKEN), F.lit(False))
    tokens = F.regexp_extract_all(F.col(text), F.lit(TOKEN), 0)
    kept = F.transform(tokens, lambda t, i: F.when(F.get(nth, i)["secret"], F.lit(MASK)).otherwise(t))
    parts = F.split(F.col(text), TOKEN)
    # both sides are worked out once, not once for every finding
    joined = F.array_join(F.zip_with(parts, kept, lambda part, token: F.concat(part, F.coalesce(token, F.lit("")))), "")
    marked = docs.where(has).join(places, row == F.col(of), "left")
    changed = marked.withColumn(text, F.when(F.col(nth).isNotNull(), joined).otherwise(F.col(text))).select(*docs.columns)
    return docs.where(~has).unionByName(changed)
