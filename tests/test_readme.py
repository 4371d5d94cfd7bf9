"""Check that the README's "Building blocks" example runs as written."""

import re
from pathlib import Path

README = Path(__file__).parents[1] / "README.md"


def test_building_blocks_example_prints_report(spark, data_root, capsys):
    (example,) = re.findall(
        r"## Building blocks\n\n```python\n(.*?)```", README.read_text(), re.S
    )
    exec(example.replace("/data/mail", str(data_root / "sf0.001")), {"spark": spark})
    assert "weighted" in capsys.readouterr().out
