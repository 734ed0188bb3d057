"""Example-based tests for regression and classification metrics."""

import pytest

from wearline.operators import metrics


def predictions(table, table_name, pairs):
    return table(
        table_name,
        [{"actual": actual, "predicted": predicted} for actual, predicted in pairs],
    )


@pytest.fixture
def one_mistake(table):
    correct_pairs = (
        [("Critical",) * 2] * 31 + [("Degraded",) * 2] * 240 + [("Healthy",) * 2] * 904
    )
    return predictions(
        table, "state_predictions", [*correct_pairs, ("Critical", "Degraded")]
    )


def test_r2_penalizes_constant_bias(table):
    predictions_df = predictions(
        table, "rul_predictions", zip([3, 2, 1, 0], [4, 3, 2, 1])
    )
    assert metrics.regression_metrics(predictions_df).first().asDict() == {
        "n_rows": 4,
        "mae": 1,
        "rmse": 1,
        "r2": 0.2,
    }


def test_r2_is_null_when_target_has_zero_variance(table):
    predictions_df = predictions(
        table, "rul_predictions", [(0.1, 1.0)] * 23
    ).repartition(5)
    assert metrics.regression_metrics(predictions_df).first().r2 is None


def test_macro_f1_weights_classes_equally(one_mistake):
    summary = metrics.classification_metrics(one_mistake).first()
    assert summary.asDict() == {"n_rows": 1176, "accuracy": 0.9991, "macro_f1": 0.994}


def test_class_report(one_mistake):
    report = {
        row.label or row.row_kind: tuple(row)[2:]
        for row in metrics.class_report(one_mistake).collect()
    }
    assert report == {
        "Critical": pytest.approx((1, 0.96875, 0.984127, 32)),
        "Degraded": pytest.approx((0.995851, 1, 0.997921, 240)),
        "Healthy": (1, 1, 1, 904),
        "macro": pytest.approx((0.998617, 0.989583, 0.994016, 1176)),
        "weighted": pytest.approx((0.999153, 0.999150, 0.999144, 1176)),
    }


def test_confusion_matrix_includes_zero_count_cells(one_mistake):
    cells = sorted(metrics.confusion_matrix(one_mistake).collect())
    assert [cell.n_rows for cell in cells] == [31, 1, 0, 0, 240, 0, 0, 0, 904]
