"""DuckDB reference queries for labels and folds, computed over fully enumerated training pairs."""

from panelcast.plans.shared_sql import FOLDED_PAIRS, PAIRS

LABELLED_PAIRS = f"SELECT *, 0::DOUBLE AS fumbles FROM {PAIRS}"

PAIR_FOLDS = f"SELECT row_id, label_row_id, game_date, seq, fold FROM {FOLDED_PAIRS}"

FOLD_BOUNDARIES = f"""
    WITH pairs AS MATERIALIZED {FOLDED_PAIRS},
    blocks AS (
        SELECT fold, min(seq) AS n_train, count(*) AS n_valid,
               min(game_date) AS valid_first_date, max(game_date) AS valid_last_date
        FROM pairs WHERE fold IS NOT NULL GROUP BY fold)
    SELECT fold, n_train, n_valid, (SELECT max(game_date) FROM pairs WHERE seq < n_train) AS train_last_date,
           valid_first_date, valid_last_date,
           (SELECT count(*) FROM pairs WHERE seq < n_train AND game_date = valid_first_date) AS n_train_on_first_date
    FROM blocks"""
