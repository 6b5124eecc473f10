import random
import re
from pathlib import Path

from shelfcast import llm
from tests.builders import collect_sorted_tuples
from tests.llm.by_hand import make_docs_df, random_words


def test_readme_example_deduplicates_documents_and_passages_then_packs(spark):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    text_a, text_b = (
        " ".join(random_words(random.Random(seed), 100)) for seed in (1, 2)
    )
    namespace = {
        "docs": make_docs_df(
            spark, {1: text_a, 2: f"{text_a} again", 3: f"{text_b} {text_a} end"}
        )
    }
    exec(example, namespace)
    assert collect_sorted_tuples(namespace["places"], "doc_id", "length", "offset") == [
        (1, 100, 101),
        (3, 101, 0),
    ]
