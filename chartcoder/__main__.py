"""Command-line entry point: ``python -m chartcoder --root <folder or URI> --prepare --train``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict, fields, replace

from chartcoder.models.optimiser import TrainingError
from chartcoder.plans.prepare import RawFiles
from chartcoder.plans.run import StaleModels, run
from chartcoder.session import session_builder
from chartcoder.settings import Settings
from chartcoder.sources.store import TableStore

SETTING_DESCRIPTIONS = {
    "embedding_size": "values per word vector",
    "batch_size": "examples per training step",
    "epochs": "most passes over the training split",
    "patience": "epochs without a better validation AUC before training stops",
    "max_length": "tokens of a note that the models read",
    "top_k": "codes predicted per test example",
    "report_samples": "test examples in the report; -1 means all",
    "max_shards": "most shards that train side by side; raise it to use a large cluster on a large corpus",
    "shard_size": "most examples that a shard trains on before all shards are averaged",
    "filters": "filters of the convolutional model",
    "kernel_width": "tokens that each of those filters reads at once",
}
MAX_DISPLAY_ROWS = 30


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartcoder",
        description="Learn to assign ICD-9 codes to discharge summaries. Stages that are off reuse their saved output.",
    )
    parser.add_argument(
        "--root",
        required=True,
        help="folder or URI under which every stage keeps its tables",
    )
    parser.add_argument(
        "--prepare",
        action="store_true",
        help="build splits, dictionaries and embedding from CSV",
    )
    parser.add_argument(
        "--train", action="store_true", help="train and test the three models"
    )
    for field in fields(RawFiles):
        parser.add_argument(
            f"--{field.name}",
            help=f"CSV file or folder (default: ROOT/input/{field.name})",
        )
    parser.add_argument(
        "--filter-first",
        action="store_true",
        help="also use summaries that follow another note",
    )
    parser.add_argument(
        "--fit-on-train",
        action="store_true",
        help="keep held-out examples out of the dictionaries",
    )
    for name, default in asdict(Settings()).items():
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option,
            type=int,
            default=default,
            help=f"{SETTING_DESCRIPTIONS[name]} (default: {default})",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chartcoder").setLevel(logging.INFO)
    try:
        settings = Settings(**{name: options[name] for name in SETTING_DESCRIPTIONS})
        spark = session_builder().getOrCreate()
        path_overrides = {
            field.name: options[field.name]
            for field in fields(RawFiles)
            if options[field.name]
        }
        report = run(
            spark,
            options["root"],
            settings,
            with_preparation=options["prepare"],
            with_training=options["train"],
            raw=replace(
                RawFiles.under(TableStore(spark, options["root"])), **path_overrides
            ),
            filter_first=options["filter_first"],
            fit_on_train=options["fit_on_train"],
        )
    except (
        FileExistsError,
        FileNotFoundError,
        StaleModels,
        TrainingError,
        ValueError,
    ) as error:
        print(f"chartcoder: {error}", file=sys.stderr)
        return 1
    report.comparison.orderBy("model").show(MAX_DISPLAY_ROWS, truncate=False)
    report.samples.orderBy("example_id").show(
        MAX_DISPLAY_ROWS, truncate=False, vertical=True
    )
    print(f"The full report is in {options['root']}/report")
    return 0


if __name__ == "__main__":
    sys.exit(main())
