"""A model that was sent to a task trains there as fast as where it was made."""

import pickle
import time

import numpy as np

from tagtally.llm import attention


def test_a_sent_model_trains_as_fast():
    draw = np.random.default_rng(1)
    texts = [draw.integers(0, 3000, 200).astype(np.uint16) for _ in range(200)]
    counts = np.bincount(np.concatenate(texts), minlength=3001)
    made = attention.new_model(attention.expected_pairs(counts), np.arange(3001) % attention.CLASSES, np.ones((3003, attention.CLASSES)))
    sent = attention.AttentionModel(**pickle.loads(pickle.dumps(vars(made))))

    def seconds(model):
        start = time.process_time()
        attention.train(model, texts, steps=20)
        return time.process_time() - start

    times = np.array([(seconds(made), seconds(sent)) for _ in range(5)]).min(0)
    assert times[1] < 1.7 * times[0]


def test_rows_of_a_symbol_lie_together():
    model = attention.new_model(np.ones(8), np.arange(8) % attention.CLASSES, np.ones((10, attention.CLASSES)))
    rows = model.rows()
    assert np.array_equal(rows[3 * 4:3 * 5].ravel(), model.symbols[4])
    again = model.with_rows(rows)
    assert all(np.array_equal(getattr(again, n), getattr(model, n)) for n in attention.TRAINED)
