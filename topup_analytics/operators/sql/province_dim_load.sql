-- One name per province code; the last line of a repeated code wins.
SELECT province_code, province FROM dim
