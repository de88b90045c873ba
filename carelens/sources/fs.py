"""Small file operations on any Hadoop-compatible store (local, HDFS, object
stores), through the session's own file-system client, so that reports and
table manifests work the same on a laptop and on a cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileStore:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(s.getPath().getName() for s in self._fs(folder).listStatus(self._path(folder)))

    def finished_folders(self, parent: str) -> list[str]:
        """Names of the folders below ``parent`` whose write job has ended."""
        marks = self._fs(parent).globStatus(self._path(f"{parent}/*/_SUCCESS"))
        return sorted(m.getPath().getParent().getName() for m in marks or [])

    def write_text(self, path: str, text: str) -> None:
        """Writes a small new text file atomically: a temporary file renamed into place."""
        tmp = path + ".tmp"
        fs = self._fs(path)
        out = fs.create(self._path(tmp), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(self._path(tmp), self._path(path)):
            raise FileExistsError(path)

    def size(self, path: str) -> int:
        return int(self._fs(path).getFileStatus(self._path(path)).getLen())

    def read_range(self, path: str, start: int, length: int) -> bytes:
        """``length`` bytes from ``start`` on, without reading the rest of the file."""
        stream = self._fs(path).open(self._path(path))
        try:
            stream.seek(start)
            return bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
        finally:
            stream.close()

    def concatenate(self, sources: list[str], target: str) -> None:
        """Joins the sources, in order, into one new target file.

        File systems that support it (HDFS) join the blocks in place, without
        copying. Elsewhere the bytes are streamed by the file-system client,
        never through Python.
        """
        fs = self._fs(target)
        if fs.exists(self._path(target)):
            raise FileExistsError(target)
        if not sources:
            self.write_text(target, "")
            return
        if fs.rename(self._path(sources[0]), self._path(target)):
            rest = sources[1:]
            if not rest:
                return
            array = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Path, len(rest))
            for i, src in enumerate(rest):
                array[i] = self._path(src)
            try:
                fs.concat(self._path(target), array)
                return
            except Exception:
                # No in-place join here: put the first part back and copy instead.
                fs.rename(self._path(target), self._path(sources[0]))
        self._copy_concatenate(sources, target)

    def _copy_concatenate(self, sources: list[str], target: str) -> None:
        fs = self._fs(target)
        out = fs.create(self._path(target), False)
        try:
            for src in sources:
                stream = self._fs(src).open(self._path(src))
                try:
                    self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, self._conf, False)
                finally:
                    stream.close()
        finally:
            out.close()

    def delete(self, path: str) -> None:
        fs = self._fs(path)
        if fs.exists(self._path(path)):
            fs.delete(self._path(path), True)
