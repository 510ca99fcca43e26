"""Text queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.sketches import CountMinSketch
from footfall.plans.workspace import materialize, new_work_path
from footfall.sources.access_log import read_log
from footfall.sources.outputs import publish
from footfall.sources.tables import read_raw_table, read_table
from footfall.text import counts, indexes


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of the text files.

    Lines end at CRLF, LF or CR and are numbered from 1 in each file. The ``copy-lines`` command
    reads raw UTF-8 files and writes their lines to a directory of text files.
    """
    return indexes.explode_numbered_lines(read_table(spark, data_dir, "text_files"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words in the text files.

    A word is a lowercased sequence of ASCII letters, digits and underscores. The ``count-words``
    command prints the labels for raw files.
    """
    return counts.top_words(
        read_raw_table(spark, data_dir, "text_files"), F.col("body")
    )


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words per language in the documents, in any script.

    The ASCII tokenizer of `word_count` splits words at accented characters and drops other scripts.
    No Unicode normalization is applied here, so composed and decomposed forms count separately.
    """
    return counts.top_words_by_language(read_raw_table(spark, data_dir, "documents"))


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent bigrams.

    Bigrams reveal common phrases in a text. They never span a line break.
    """
    return counts.top_bigrams(
        read_raw_table(spark, data_dir, "text_files"), F.col("body")
    )


def search_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent search words.

    Words are extracted from the ``q`` parameter of ``/search`` requests, after URL-decoding it
    once.
    """
    return counts.top_search_words(read_log(spark, data_dir))


def word_frequency_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full vocabulary sorted by frequency.

    ``file_count`` distinguishes words common across files from those repeated in a single file.
    """
    vocabulary = indexes.build_vocabulary(read_raw_table(spark, data_dir, "text_files"))
    return publish(vocabulary, output or new_work_path(spark, "vocabulary"))


def word_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index mapping each word to the files and lines that contain it.

    The output is sorted by word, so filtering on a word skips nearly all output files.
    """
    inverted_index = indexes.build_inverted_index(
        read_raw_table(spark, data_dir, "text_files")
    )
    return publish(inverted_index, output or new_work_path(spark, "concordance"))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words in each file.

    ``score`` is the TF-IDF: the word's count in the file times the logarithm of the ratio of all
    files to those that contain the word.
    """
    return indexes.extract_keywords(read_raw_table(spark, data_dir, "text_files"))


def approx_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a count-min sketch of the words and use it to estimate each word's count.

    The sketch size is independent of the input size. It never underestimates, and rarely
    overestimates by more than 0.01% of the total word count.
    """
    files = read_raw_table(spark, data_dir, "text_files")
    word_counts = materialize(counts.count_words(files, F.col("body")))
    count_min = CountMinSketch()
    sketch = count_min.build(word_counts, "word", "count")
    stored_sketch = publish(sketch, output or new_work_path(spark, "word-sketch"))
    return count_min.estimate(stored_sketch, word_counts, "word")
