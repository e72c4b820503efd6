"""Locate and read tokenizer definitions in the JSON format of the ``tokenizers`` library."""

import os

from pyspark.sql import SparkSession

from tallyhouse.sources.folders import Folder


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Return the JSON text of file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The folder is a URL or a local path on the driver. Executors do not need access to it.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    folder_url = folder if ":/" in folder else f"file://{os.path.abspath(folder)}"
    return Folder(spark, folder_url).read_text(name)
