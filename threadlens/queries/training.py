"""Queries that train and evaluate classifiers on the hand labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import spread
from threadlens.operators import labels, terms, validation
from threadlens.operators.comments import prepare_comments
from threadlens.operators.timeline import rolling_sentiment
from threadlens.operators.training import weights_table
from threadlens.operators.vocabulary import describe_features, term_frequencies
from threadlens.plans.corpus import Corpus
from threadlens.plans.saved_models import SavedModel, tune_reg_params
from threadlens.tags import tag_columns


def labelled_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Join ratings to their comment bodies, and encode the three ratings as six binary labels."""
    return labels.with_tag_labels(_rated_comments(Corpus(spark, folder))).drop(
        "created_utc"
    )


def label_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Report each tag's class balance and the number of unparseable or conflicting ratings."""
    return labels.class_balance(_rated_comments(Corpus(spark, folder)))


def rater_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure inter-rater agreement on comments that were rated more than once."""
    return labels.rater_agreement(Corpus(spark, folder).table("hand_labels"))


def rater_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each rater's agreement with the others, to find unreliable raters before training."""
    return labels.rater_reliability(Corpus(spark, folder).table("label_ratings"))


def labelled_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms found in at least five labelled comments, with their frequencies."""
    return term_frequencies(Corpus(spark, folder).training().clean.get())


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the persisted training table with its feature vectors decoded into terms."""
    stages = Corpus(spark, folder).training()
    training_df = stages.training.get().select("id", *tag_columns("label"), "features")
    return describe_features(training_df, stages.vocabulary.get())


def label_term_association(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the association between each vocabulary term and each hand-labelled tag."""
    stages = Corpus(spark, folder).training()
    return terms.label_association(stages.training.get(), stages.vocabulary.get())


def train_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Train, cross-validate and save the six classifiers, and return their weights."""
    stages = Corpus(spark, folder).training()
    return weights_table(spark, stages.vocabulary.get(), stages.fit_and_validate())


def publish_trained_model(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the trained classifiers as model tables, and compute rolling sentiment with them."""
    corpus = Corpus(spark, folder)
    stages = corpus.training()
    model = SavedModel(spark, corpus.output_path("trained_model"))
    model.save(stages.vocabulary.get(), [stage.get() for stage in stages.classifiers])
    return rolling_sentiment(Corpus(spark, folder, model.publish_tables()).scored())


def train_and_score_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the hand labels, score every prepared comment, and return the persisted result."""
    return Corpus(spark, folder).training().scored.get()


def cross_validation_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's area under the ROC curve with five-fold cross-validation."""
    return Corpus(spark, folder).training().validation.get().drop("strength")


def regularization_search(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate four regularization strengths, and save the best classifier for each tag."""
    corpus = Corpus(spark, folder)
    best_model = SavedModel(spark, corpus.output_path("tuned_model"))
    cv_results = tune_reg_params(corpus.training(), best_model)
    return cv_results.withColumn("strength", F.col("strength").cast("string"))


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train on a random half of the labelled rows, and return predictions for all of them."""
    stages = Corpus(spark, folder).training()
    return validation.holdout_predictions(
        stages.training.get(), stages.vocabulary.get()
    )


def temporal_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train classifiers on the first year and evaluate them on each later month."""
    return validation.temporal_holdout(_labelled_documents(Corpus(spark, folder)))


def ngram_order_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how bigrams and trigrams affect classifier performance and vocabulary size."""
    labelled_df = spread(Corpus(spark, folder).training().labelled.get())
    return validation.compare_ngram_orders(labels.binarize_ratings(labelled_df))


def three_way_stance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of a for/neutral/against model per subject on later months."""
    return validation.multiclass_confusion_matrix(
        _labelled_documents(Corpus(spark, folder))
    )


def _rated_comments(corpus: Corpus) -> DataFrame:
    comments = prepare_comments(corpus.table("forum_comments"))
    return labels.match_labels(comments, corpus.table("hand_labels"))


def _labelled_documents(corpus: Corpus) -> DataFrame:
    return labels.binarize_ratings(corpus.training().clean.get())
