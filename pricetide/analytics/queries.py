"""Entry points that run the analytics queries against a dataset directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics import coins, intraday, market, strategy, trend, watchlists
from pricetide.defaults import FROM_DATE, LEAD_COIN_ID, TO_DATE
from pricetide.operators.averages import ticks_with_averages
from pricetide.operators.prices import get_daily_prices, first_tick_per_day
from pricetide.plans.runs import get_watchlist_members
from pricetide.sources.datasets import Datasets


def _load_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_prices(Datasets(spark, data_dir).bronze)


def _load_watchlist_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_watchlist_members(Datasets(spark, data_dir).runs)


def crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return BUY and SELL signals where a coin's moving averages cross.

    Days on which the averages are equal are skipped, and a coin's initial trend direction does not
    count as a crossover.
    """
    return trend.find_crossovers(_load_daily_prices(spark, data_dir))


def latest_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest moving averages and whether they are converging.

    A narrowing spread is an early warning: ``expected_signal`` is what a crossover would produce.
    """
    return trend.get_latest_trend(_load_daily_prices(spark, data_dir))


def chart_series(
    spark: SparkSession,
    data_dir: str,
    from_date: datetime.date = FROM_DATE,
    to_date: datetime.date = TO_DATE,
) -> DataFrame:
    """Return prices and moving averages over a date range, in plotting order.

    The averages include days before the range, so narrowing the range does not change them.
    """
    return trend.build_chart_series(
        _load_daily_prices(spark, data_dir), from_date, to_date
    )


def calendar_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages over 5 and 20 calendar days.

    Unlike the default row-based windows, these range-based windows do not extend further back over
    gaps. Each also reports its number of days with data.
    """
    return trend.compute_calendar_averages(_load_daily_prices(spark, data_dir))


def exponential_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short and long exponential moving averages.

    They weight recent prices most heavily, so they react faster than simple moving averages.
    """
    return trend.compute_exponential_averages(_load_daily_prices(spark, data_dir))


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their trailing volatility.

    A return requires the previous calendar day's price. Volatility is the sample standard deviation
    over 20 days and is not annualized.
    """
    return trend.compute_volatility(_load_daily_prices(spark, data_dir))


def moving_avg_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands around the long moving average and flag breakouts.

    The bands are two standard deviations above and below the average, over the same window.
    """
    return trend.compute_bollinger_bands(_load_daily_prices(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown with its peak, trough and recovery dates.

    This is the worst loss a holder could have incurred. The dates are null if the price never fell.
    """
    return trend.compute_max_drawdowns(_load_daily_prices(spark, data_dir))


def crossover_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the trades triggered by the crossover signals.

    Each BUY is closed by the next SELL, or valued at the coin's last price. Fees are excluded.
    """
    return strategy.build_trades(_load_daily_prices(spark, data_dir))


def crossover_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine crossover strategies per coin against buy-and-hold.

    This shows how sensitive a result is to the window lengths of the two averages.
    """
    return strategy.sweep_window_lengths(_load_daily_prices(spark, data_dir))


def crossover_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily equity curves for the crossover strategy, net of fees, and buy-and-hold.

    Both start at one dollar, and each buy and sell incurs a 0.1 percent fee.
    """
    return strategy.compute_equity_curves(_load_daily_prices(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns 1, 5 and 20 days after the signals.

    Signals are evaluated across all coins. A hit is a rise after BUY or a fall after SELL, and the
    median is exact.
    """
    return strategy.compute_forward_returns(_load_daily_prices(spark, data_dir))


def unified_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, bronze and the warehouse into one daily history, with each price's source.

    Sources take priority in that order, so each only fills gaps left by higher-priority ones.
    """
    datasets = Datasets(spark, data_dir)
    return market.build_unified_history(
        datasets.points, datasets.bronze, datasets.warehouse
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uptrending coins, downtrending coins and crossover signals per date.

    This distinguishes market-wide moves from those limited to a few coins.
    """
    return market.compute_market_breadth(_load_daily_prices(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each date.

    Coins are ranked by growth since the previous calendar day, with ties broken by the lower id.
    """
    return market.rank_top_movers(
        _load_daily_prices(spark, data_dir), Datasets(spark, data_dir).catalog
    )


def approx_similar_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coin pairs with similar daily returns using locality-sensitive hashing.

    Each pair's log returns have a cosine similarity of at least 0.9, computed exactly. A few pairs
    near that threshold may be missed.
    """
    return market.find_similar_coins(_load_daily_prices(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins with highly similar daily returns.

    Signals within a group are not independent. Groups are the connected components formed by pairs
    whose log returns have a cosine similarity of at least 0.9.
    """
    return market.find_comoving_groups(_load_daily_prices(spark, data_dir))


def daily_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first price per coin and day.

    This downsamples the feed to the daily grain that the daily averages assume.
    """
    return first_tick_per_day(Datasets(spark, data_dir).points)


def tick_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the short and long moving averages at every tick.

    The windows span 6 and 21 ticks, regardless of the time between them.
    """
    return ticks_with_averages(Datasets(spark, data_dir).points)


def tick_time_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 120-hour and 480-hour averages at every tick.

    Fixed-duration windows make coins with very different tick rates comparable.
    """
    return intraday.compute_time_window_averages(Datasets(spark, data_dir).points)


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and monthly OHLC candles.

    Weeks start on Monday. A period without ticks has no candle.
    """
    return intraday.build_candles(Datasets(spark, data_dir).points)


def hourly_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill prices onto a regular hourly grid.

    This aligns timestamps across coins. Each hour uses the latest tick at or before it, unless that
    tick is more than 48 hours old.
    """
    return intraday.resample_hourly(Datasets(spark, data_dir).points)


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the feed price as of the start of each date that has an external reference price.

    Only a tick at or up to 48 hours before midnight can match. A ``quote_ratio`` far from 1
    indicates an error in one of the sources.
    """
    datasets = Datasets(spark, data_dir)
    return intraday.compare_day_start_prices(datasets.known_prices, datasets.points)


def time_weighted_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily time-weighted average price (TWAP).

    A burst of quotes would dominate an unweighted mean, so each quote is weighted by the time until
    the next one, capped at 48 hours.
    """
    return intraday.compute_time_weighted_prices(Datasets(spark, data_dir).points)


def price_in_lead_coin(
    spark: SparkSession, data_dir: str, coin_id: str = LEAD_COIN_ID
) -> DataFrame:
    """Convert all other coins' tick prices into units of the lead coin, ``coin_id``.

    This factors out market-wide movement. The converted price is null if the lead coin's latest
    quote is more than two hours old.
    """
    return intraday.convert_to_lead_coin(Datasets(spark, data_dir).points, coin_id)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each coin to at most 400 ticks while preserving the shape of its line chart.

    The series is split into 100 time buckets, each keeping its first, last, min and max tick.
    """
    return intraday.downsample(Datasets(spark, data_dir).points)


def watchlist_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist's coins with name, latest price and 24-hour growth.

    A coin is ``stale`` if it has no price or lags the feed by more than three hours.
    """
    datasets = Datasets(spark, data_dir)
    return watchlists.build_dashboard(
        _load_watchlist_members(spark, data_dir), datasets.points, datasets.catalog
    )


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index for each watchlist.

    The index starts at 100 and compounds daily by the mean non-null growth of the current members.
    """
    return watchlists.compute_equal_weight_index(
        _load_watchlist_members(spark, data_dir), _load_daily_prices(spark, data_dir)
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations within each watchlist.

    High correlations mean that a watchlist is less diversified than its size suggests. A pair needs
    at least 20 overlapping days.
    """
    return watchlists.compute_correlations(
        _load_watchlist_members(spark, data_dir), _load_daily_prices(spark, data_dir)
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each coin's symbol and name.

    ``valid_to`` is exclusive: it is the first snapshot in which a version no longer applies, or
    null for a current version.
    """
    return coins.build_name_history(Datasets(spark, data_dir).catalog_pages)


def coin_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that likely refer to the same coin after a rename or migration.

    An id change splits a coin's price history. Ids are linked if they have ever had the same
    symbol and name.
    """
    return coins.find_identity_groups(Datasets(spark, data_dir).catalog_pages)
