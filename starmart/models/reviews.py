"""Low-score classification and topic modelling for review messages."""

import unicodedata
from datetime import date

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    HashingTF,
    NGram,
    Normalizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
)

from starmart.functions.parsing import parse
from starmart.functions.text import tokenize_words
from starmart.models import training
from starmart.models.training import DEFAULT_CUTOFF, RIDGE
from starmart.operators.dedup import filter_non_empty
from starmart.operators.joins import union_all
from starmart.operators.ranking import top_k_per_group
from starmart.plans.orders import (
    HIGHEST_LOW_SCORE,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    get_latest_reviews,
)
from starmart.scratch import materialize
from starmart.session import map_concurrently
from starmart.sources.staging import Staging

MESSAGE_COLUMN = "review_comment_message"
TERM_BUCKETS = 1 << 15
TERMS_PER_TOPIC = 12
TOPIC_ITERATIONS = 12

SENTIMENTS = ("complaint", "neutral", "praise", "unscored")
MIN_PRAISE_SCORE = 4
# Negations reverse a sentence's meaning, so they are excluded from the stop word list.
NEGATIONS = {"não", "nem", "sem"}


def _term_stages() -> list[Transformer]:
    """Return stages that build ``terms`` from ``words`` and their bigrams.

    Bigrams distinguish "no defect" from "defect".
    """
    return [
        NGram(inputCol="words", outputCol="pairs"),
        SQLTransformer(
            statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"
        ),
    ]


def low_review_probabilities(
    staging: Staging, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the low-score flag and its predicted probability for each order's latest review.

    The model uses only the message text. Reviews answered before the cutoff are used for training,
    and the rest are scored and returned.
    """
    dataset = materialize(
        filter_non_empty(
            get_latest_reviews(staging["order_reviews"]), MESSAGE_COLUMN
        ).select(
            "order_id",
            "answered_at",
            (col("review_score") <= HIGHEST_LOW_SCORE).alias("is_low"),
            tokenize_words(MESSAGE_COLUMN).alias("words"),
        )
    )
    train_df, test_df = training.split_at_cutoff(dataset, "answered_at", cutoff)
    stages = [
        *_term_stages(),
        HashingTF(
            inputCol="terms",
            outputCol="has_term",
            numFeatures=TERM_BUCKETS,
            binary=True,
        ),
        Normalizer(inputCol="has_term", outputCol="features"),
        LogisticRegression(regParam=RIDGE, standardization=False, maxIter=20),
    ]
    labelled_df = train_df.withColumn("label", col("is_low").cast("double"))
    model = None if train_df.isEmpty() else Pipeline(stages=stages).fit(labelled_df)
    predictions = training.predict(
        model, test_df, "low_probability", training.probability()
    )
    return predictions.select("order_id", "is_low", "low_probability")


def review_topics(staging: Staging, topics_per_tone: int = 4) -> DataFrame:
    """Assign a dominant topic to each distinct review that has a message.

    The review score determines the sentiment (``tone``). A separate latent Dirichlet allocation
    (LDA) model is fitted per sentiment, so no topic mixes complaints with praise. ``topic_terms``
    labels the topic, and ``topic_share`` is its weight in the message. Messages with no tokens get
    a null topic. Terms are hashed and there is no subsampling, so all terms and messages are used.
    """
    messages = _tokenize_reviews(staging["order_reviews"])
    has_words = size("words") > 0
    tones = [
        tone
        for (tone,) in messages.filter(has_words).select("tone").distinct().collect()
    ]

    def assign_topics(tone: str) -> DataFrame:
        corpus = messages.filter(has_words & (col("tone") == tone))
        model = _fit_topic_model(corpus, topics_per_tone)
        return _with_topic(
            corpus, model, first_topic=SENTIMENTS.index(tone) * topics_per_tone + 1
        )

    topic_schema = {"topic": "int", "topic_terms": "string", "topic_share": "double"}
    unassigned_df = messages.filter(~has_words).withColumns(
        {name: lit(None).cast(data_type) for name, data_type in topic_schema.items()}
    )
    return union_all(
        [unassigned_df, *map_concurrently(messages.sparkSession, assign_topics, tones)]
    ).drop("words")


def _tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Materialize the distinct reviews that have a message, tokenized into ``words``.

    Stop words are removed unless that would leave no tokens.
    """
    stop_words = [
        unicodedata.normalize("NFD", word).encode("ascii", "ignore").decode()
        for word in StopWordsRemover.loadDefaultStopWords("portuguese")
        if word not in NEGATIONS
    ]
    remover = StopWordsRemover(
        inputCol="all_words",
        outputCol="words",
        stopWords=stop_words,
        caseSensitive=True,
    )
    complaint, neutral, praise, unscored = SENTIMENTS
    score = parse("review_score", "smallint")
    tone = (
        when(score.between(LOWEST_SCORE, HIGHEST_LOW_SCORE), complaint)
        .when(score.between(MIN_PRAISE_SCORE, HIGHEST_SCORE), praise)
        .when(score.between(LOWEST_SCORE, HIGHEST_SCORE), neutral)
        .otherwise(unscored)
    )
    tokenized_df = (
        filter_non_empty(reviews, MESSAGE_COLUMN)
        .distinct()
        .select(
            "review_id",
            "order_id",
            score.alias("review_score"),
            tone.alias("tone"),
            tokenize_words(MESSAGE_COLUMN).alias("all_words"),
        )
    )
    tokens = when(size("words") > 0, col("words")).otherwise(col("all_words"))
    return materialize(
        remover.transform(tokenized_df).withColumn("words", tokens).drop("all_words")
    )


def _fit_topic_model(messages: DataFrame, num_topics: int) -> PipelineModel:
    stages = [
        *_term_stages(),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=TERM_BUCKETS,
            binary=True,
        ),
        # A small prior and learning offset keep unused hash buckets from dominating a small corpus.
        LDA(
            k=num_topics,
            maxIter=TOPIC_ITERATIONS,
            subsamplingRate=1.0,
            learningOffset=0.001,
            topicConcentration=0.01,
            seed=0,
        ),
    ]
    return Pipeline(stages=stages).fit(messages)


def _with_topic(
    messages: DataFrame, model: PipelineModel, first_topic: int
) -> DataFrame:
    max_share = array_max("mix")
    topic = (
        (array_position("mix", max_share) - 1 + first_topic).cast("int").alias("topic")
    )
    assignments = materialize(
        model.transform(messages)
        .withColumn("mix", vector_to_array(col("topicDistribution")))
        .select(*messages.columns, topic, max_share.alias("topic_share"), "terms")
    )
    labelled_df = assignments.join(broadcast(_topic_names(assignments)), "topic")
    return labelled_df.select(*messages.columns, "topic", "topic_terms", "topic_share")


def _topic_names(assignments: DataFrame) -> DataFrame:
    """Label each topic with its most frequent terms, omitting unigrams covered by a top bigram."""
    occurrences = assignments.select(
        "topic", explode(array_distinct("terms")).alias("term")
    )
    counts = occurrences.groupBy("topic", "term").count()
    top_terms = top_k_per_group(
        counts, ["topic"], [desc("count"), "term"], TERMS_PER_TOPIC, "rank"
    )
    terms = sort_array(collect_list(struct("rank", "term")))["term"].alias("terms")
    bigram_words = split(
        array_join(F.filter("terms", lambda term: term.contains(" ")), " "), " "
    )
    topic_label = array_join(array_except("terms", bigram_words), ", ").alias(
        "topic_terms"
    )
    return top_terms.groupBy("topic").agg(terms).select("topic", topic_label)
