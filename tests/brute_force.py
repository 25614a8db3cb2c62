"""Naive reference implementations of the models and metrics, independent of the library code."""

import re

import numpy as np
import pyarrow.parquet as pq

INT_ARRAY_PATTERN = re.compile(r"\[ *(-?[0-9]{1,9} *(, *-?[0-9]{1,9} *)*)?\]")


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def group_tensors_by_model(rows):
    tensors_by_model = {}
    for row in rows:
        tensors_by_model.setdefault(row["model"], {})[row["tensor"]] = np.reshape(
            row["weights"], row["shape"]
        )
    return tensors_by_model


def tokenize(text):
    return [
        word
        for word in re.findall("[a-z0-9_]+", (text or "").lower())
        if not word.isdigit()
    ]


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def cnn_attention(w, x):
    """Return the convolution outputs per token and each label's attention weights over the tokens."""
    kernel_size = w["conv_weight"].shape[2]
    padded = np.pad(x, [(kernel_size // 2, kernel_size // 2), (0, 0)])
    windows = np.array(
        [
            padded[start : start + kernel_size].T
            for start in range(len(padded) - kernel_size + 1)
        ]
    )
    h = np.tanh(
        np.tensordot(windows, w["conv_weight"], ((1, 2), (1, 2))) + w["conv_bias"]
    )
    exp_scores = np.exp(w["attention_weight"] @ h.T)
    return h, exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _gru_step(w, x, h, suffix=""):
    i_r, i_z, i_n = np.split(w["weight_ih" + suffix] @ x + w["bias_ih" + suffix], 3)
    h_r, h_z, h_n = np.split(w["weight_hh" + suffix] @ h + w["bias_hh" + suffix], 3)
    r, z = sigmoid(i_r + h_r), sigmoid(i_z + h_z)
    return (1 - z) * np.tanh(i_n + r * h_n) + z * h


def final_hidden_state(model, w, x):
    if model == "GRU":
        h = np.zeros(16)
        for token in x:
            h = _gru_step(w, token, h)
        return np.concatenate([h, _gru_step(w, x[-1], np.zeros(16), "_reverse")])
    h = c = np.zeros(32)
    for token in x:
        i, f, g, o = np.split(
            w["weight_ih"] @ token + w["bias_ih"] + w["weight_hh"] @ h + w["bias_hh"], 4
        )
        c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
        h = sigmoid(o) * np.tanh(c)
    return h


def logits(model, w, x):
    if model == "CNN_Attn":
        h, attention = cnn_attention(w, x)
        return np.array(
            [
                output_weight @ (a @ h)
                for output_weight, a in zip(w["output_weight"], attention)
            ]
        )
    return w["output_weight"] @ final_hidden_state(model, w, x) + w["output_bias"]


def bce_loss(z, y):
    return float(np.mean(np.log(1 + np.exp(np.where(y, -z, z)))))


def auc(z, y):
    positives, negatives = z[y], z[~y]
    if not positives.size or not negatives.size:
        return None
    return float(
        np.mean(
            [
                np.mean(score > negatives) + np.mean(score == negatives) / 2
                for score in positives
            ]
        )
    )


def example_auc(z, y):
    valid_aucs = [value for value in map(auc, z, y) if value is not None]
    return float(np.mean(valid_aucs)) if valid_aucs else None


def compute_metrics(z, y):
    """Return loss, accuracy, micro F1, macro F1, micro AUC and example AUC for (examples x labels) matrices."""
    y_pred = sigmoid(z) >= 0.2
    tp = (y_pred & y).sum(axis=0)
    errors = (y_pred != y).sum(axis=0)
    per_label_f1 = [
        2 * n_tp / (2 * n_tp + n_errors) for n_tp, n_errors in zip(tp, errors) if n_tp
    ]
    micro_f1 = 2 * tp.sum() / (2 * tp.sum() + errors.sum()) if tp.sum() else 0.0
    macro_f1 = np.mean(per_label_f1 or [0])
    return (
        bce_loss(z, y),
        np.mean(y_pred == y),
        micro_f1,
        macro_f1,
        auc(z.ravel(), y.ravel()),
        example_auc(z, y),
    )


def early_stopping(epoch_scores, patience):
    """Return the best epoch, its score, the last epoch and whether early stopping was triggered."""
    best_epoch = None
    best_score = None
    epochs_since_best = 0
    for epoch, score in epoch_scores:
        epochs_since_best += 1
        if score is not None and score - (best_score or 0) > 1e-9:
            best_epoch = epoch
            best_score = score
            epochs_since_best = 0
        if epochs_since_best == patience:
            break
    return best_epoch, best_score, epoch, epochs_since_best == patience


def run_adam(weights, gradient_fn, n_steps):
    """Run Adam and return the initial weights followed by the weights after each step."""
    trajectory = [weights]
    exp_avg = {}
    exp_avg_sq = {}
    for step in range(1, n_steps + 1):
        weights = dict(weights)
        for name, grad in gradient_fn(trajectory[-1]).items():
            exp_avg[name] = 0.9 * exp_avg.get(name, 0) + 0.1 * grad
            exp_avg_sq[name] = 0.999 * exp_avg_sq.get(name, 0) + 0.001 * grad * grad
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] = weights[name] - 0.001 * update
        trajectory.append(weights)
    return trajectory


class SavedArtifacts:
    """The saved dictionaries, model weights and valid stored examples loaded from a data directory."""

    def __init__(self, data_dir):
        vocabulary = read(data_dir, "saved_vocab")
        self.token_ids = {row["word"]: row["token_index"] for row in vocabulary}
        self.vectors = {
            row["token_index"]: np.array(row["vector"]) for row in vocabulary
        }
        self.codes = {
            row["label_index"]: row["code"] for row in read(data_dir, "saved_labels")
        }
        self.weights = group_tensors_by_model(read(data_dir, "saved_weights"))
        self.examples = []
        for row in read(data_dir, "stored_examples"):
            serialized_lists = row["token_list"], row["label_list"]
            if all(
                text and INT_ARRAY_PATTERN.fullmatch(text) for text in serialized_lists
            ):
                tokens, labels = (
                    [int(number) for number in re.findall("-?[0-9]+", text)]
                    for text in serialized_lists
                )
                if set(tokens) <= {-1, *self.vectors} and set(labels) <= set(
                    self.codes
                ):
                    self.examples.append(
                        (row["example_id"], row["split"], tokens, labels)
                    )

    def embed(self, token_ids):
        unknown_vector = self.weights["GRU"]["unknown_vector"]
        return np.array(
            [
                self.vectors.get(token, unknown_vector)
                for token in token_ids[:1000] or [-1]
            ]
        )

    def embed_words(self, words):
        return self.embed([self.token_ids.get(word, -1) for word in words])

    def split(self, split_name):
        """Return a split's embedded sequences and its (examples x labels) ground-truth matrix."""
        split_examples = [
            example for example in self.examples if example[1] == split_name
        ]
        y_true = np.array(
            [
                [label in example[3] for label in range(len(self.codes))]
                for example in split_examples
            ]
        )
        return [self.embed(example[2]) for example in split_examples], y_true

    def score_split(self, split_name, model, weights):
        sequences, y_true = self.split(split_name)
        return np.array([logits(model, weights, x) for x in sequences]), y_true
