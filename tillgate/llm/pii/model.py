"""A fitted span classifier, stored as SQL expressions so that inference runs inline on each row."""

import json
from dataclasses import asdict, dataclass
from pathlib import Path

BUNDLED_MODEL_PATH = Path(__file__).with_name("model.json")


@dataclass(frozen=True)
class SpanModel:
    """Gradient-boosted ``trees`` over the feature struct ``f``, with logistic calibration and per-kind thresholds."""

    trees: list[str]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def margin(self) -> str:
        return " + ".join(self.trees)

    def probability(self) -> str:
        return (
            f"1 / (1 + exp(-({self.slope}D * ({self.margin()}) + {self.intercept}D)))"
        )

    def threshold(self, kind: str) -> str:
        return f"map({', '.join(f'{name!r}, {cutoff}D' for name, cutoff in self.thresholds.items())})[{kind}]"

    def save(self, path: str | Path) -> None:
        Path(path).write_text(json.dumps(asdict(self), indent=1) + "\n")

    @classmethod
    def load(cls, path: str | Path = BUNDLED_MODEL_PATH) -> "SpanModel":
        return cls(**json.loads(Path(path).read_text()))
