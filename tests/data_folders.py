"""Where the table folders of the tests lie.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and the small 'odd' copy with nulls and repeated rows).
"""

import os


def data_dir(name: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
