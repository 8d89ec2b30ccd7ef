"""Synthetic training samples for the secret scanner's models, for teams without their own labelled data.

Negative samples are identifiers built from corpus words, so the scanner learns the corpus's languages.
Positive samples are pseudo-random strings derived from hashes, in the encodings commonly used for keys.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.llm.frames import bounded_sample, literal_table, text_or_empty

SAMPLE_DOCUMENTS = 300

# Words common in source code identifiers, which the models would not learn from prose alone.
CODE_WORDS = """
abstract access account adapter address application argument array async attribute authorization backend base batch
binary block body boolean browser buffer builder button bytes cache callback channel check checksum child class click
client cluster column command compiler component config connection constructor container content context controller
cookie count create current customer database debug default delete dependency device dialog directory display
document download editor element enabled encoding endpoint environment error event exception executor export
expression extension factory field file filter first folder format frame function generator get global graph group
handler header height helper history host http identifier image implementation import index input instance interface
internal iterator java job json keyboard label layout length library limit listener loader local logger manager
mapping maximum memory message method minimum model module name network next node number object offset option order
output package parameter parent parser path payload pixel platform plugin policy position prefix private process
project property provider proxy public query queue reader record registry remove repository request resource
response result retry runtime schema search security serializer server service session set settings size socket
source start state static status storage stream string system table target template test text thread timeout
transaction type update upload user util validator value variable version view width window worker wrapper writer zone
"""


def generate_labelled_samples(
    docs_df: DataFrame, max_documents: int = SAMPLE_DOCUMENTS, text: str = "text"
) -> DataFrame:
    """Generate `text` and `is_secret` rows from `CODE_WORDS` and at most `max_documents` distinct texts.

    An empty corpus still produces the samples from `CODE_WORDS`.
    """
    prose_df = bounded_sample(
        docs_df.select(text_or_empty(text).alias("text")), max_documents
    )
    code_words_df = literal_table(docs_df.sparkSession, ["text"], [[CODE_WORDS]])
    copy_id = F.explode(F.sequence(F.lit(0), F.lit(max_documents // 2)))
    sources_df = prose_df.withColumn("copy", F.lit(-1)).union(
        code_words_df.withColumn("copy", copy_id)
    )

    # Permute the words differently in each copy to get a wide variety of word combinations.
    words = F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{2,}"), 0)
    keyed_words = F.transform(
        words,
        lambda word, pos: F.struct(F.xxhash64(word, pos, "copy"), word.alias("word")),
    )
    trigrams = F.regexp_extract_all(
        F.array_join(F.sort_array(keyed_words)["word"], " "), F.lit(r"\w+ \w+ \w+"), 0
    )
    phrases_df = sources_df.repartition("text", "copy").select(
        F.explode(trigrams).alias("phrase")
    )

    exprs_by_label = {
        False: _identifier(F.col("phrase")),
        True: _random_string(F.col("phrase")),
    }
    samples = F.array(
        *(
            F.struct(expr.alias("text"), F.lit(label).alias("is_secret"))
            for label, expr in exprs_by_label.items()
        )
    )
    return phrases_df.select(F.inline(samples))


def _identifier(phrase: Column) -> Column:
    number = F.pmod(F.hash(phrase), F.lit(3000)).cast("string")
    pascal_case = F.replace(F.initcap(phrase), F.lit(" "))
    snake_case = F.translate(phrase, " ", "_")
    return _choose_style(
        phrase,
        F.replace(phrase, F.lit(" ")),
        pascal_case,
        F.concat(F.left(phrase, F.lit(1)), F.substr(pascal_case, F.lit(2))),
        snake_case,
        F.upper(snake_case),
        F.upper(F.replace(phrase, F.lit(" "))),
        F.concat_ws("_", snake_case, number),
        F.concat_ws("-", F.translate(phrase, " ", "-"), number, F.reverse(number)),
        F.concat_ws("/", F.lit(""), number, F.translate(phrase, " ", "/")),
        F.pmod(F.xxhash64(phrase), F.lit(10**12)).cast("string"),
    )


def _random_string(phrase: Column) -> Column:
    digest = F.sha2(phrase, 256)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/=", "")
    return _choose_style(
        phrase,
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
        F.translate(alphanumeric, string.digits, ""),
        F.left(digest, F.lit(32)),
        F.upper(F.left(digest, F.lit(32))),
    )


def _choose_style(phrase: Column, *styles: Column) -> Column:
    return F.elt(
        F.pmod(F.hash(phrase, F.lit("style")), F.lit(len(styles))) + 1, *styles
    )
